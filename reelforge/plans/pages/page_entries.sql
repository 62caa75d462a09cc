-- The last value of every key of every whole JSON object.
WITH objects AS (
  SELECT ord, CASE WHEN try(json_type(page_json)) = 'OBJECT' THEN page_json END AS page
  FROM wiki_records
)
SELECT ord, entry.key AS key_name, entry.type AS kind,
  CASE entry.type
    WHEN 'NULL' THEN NULL
    WHEN 'ARRAY' THEN entry.value ->> '$[*]'
    ELSE [entry.value ->> '$']
  END AS items
FROM objects, json_each(page) AS entry
QUALIFY row_number() OVER (PARTITION BY ord, entry.key ORDER BY entry.id DESC) = 1
