-- The rows of read_wiki_files, whose page_json may be laid out otherwise, with an ord and a time.
WITH arrays AS (
  SELECT file_no, exported_at,
    CASE WHEN try(json_type(file_text)) = 'ARRAY' THEN json_extract(file_text, '$[*]') END AS pages
  FROM wiki_files
), listed AS (
  SELECT file_no, exported_at, generate_subscripts(pages, 1) - 1 AS position,
    unnest(pages)::VARCHAR AS page_json
  FROM arrays
  WHERE len(list_filter(pages, lambda page: json_type(page) IS DISTINCT FROM 'OBJECT')) = 0
), wiki_records AS (
  SELECT row_number() OVER (ORDER BY file_no, position) AS ord, * FROM listed
)
SELECT file_no, position, url, coalesce(list_sort(map_keys(page)), []) AS key_names, page_json,
  ord, exported_at
FROM wiki_records JOIN ({{page_records}}) USING (ord)
