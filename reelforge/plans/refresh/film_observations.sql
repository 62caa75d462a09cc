-- The starting row of each film, and its typed delivered rows numbered in order of arrival.
WITH delivered AS (
  SELECT row_number() OVER (ORDER BY file_no, position) AS ord, * EXCLUDE file_text
  FROM ({{read_metadata_files}}) JOIN metadata_files USING (file_no)
)
SELECT *, NULL::TIMESTAMP AS exported_at FROM ({{first_film_rows}})
UNION ALL
SELECT typed.*, exported_at
FROM (WITH film_metadata AS (FROM delivered) FROM ({{clean_metadata}})) AS typed
JOIN delivered USING (ord)
WHERE typed.id IS NOT NULL
