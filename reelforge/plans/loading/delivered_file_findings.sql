-- The rows of audit_delivery_files, without its own words for the reason of a rejection.
WITH files AS (
  SELECT 'pages' AS source, file_no, file_text,
    CASE WHEN try(json_type(file_text)) = 'ARRAY' THEN len(list_filter(
      json_extract(file_text, '$[*]'), lambda page: json_type(page) IS DISTINCT FROM 'OBJECT'
    )) = 0 END AS accepted
  FROM wiki_files
  UNION ALL
  SELECT 'metadata', file_no, file_text, file_no IN (SELECT file_no FROM ({{metadata_headers}}))
  FROM metadata_files
), found AS (
  FROM (
    WITH wiki_records AS (FROM ({{delivered_page_records}}))
    SELECT 'pages' AS source, file_no, verdict = 'film' AS is_usable
    FROM wiki_records JOIN ({{select_film_records}}) USING (ord)
  )
  UNION ALL
  SELECT 'metadata', file_no, adult = 'False' FROM ({{read_metadata_files}})
), counts AS (
  SELECT source, file_no, count(*) AS n_records, count(*) FILTER (is_usable) AS n_usable
  FROM found
  GROUP BY source, file_no
)
SELECT source, file_no,
  CASE
    WHEN coalesce(file_text, '') = '' THEN 'empty' WHEN accepted THEN 'accepted' ELSE 'rejected'
  END AS verdict,
  coalesce(n_records, 0) AS records, coalesce(n_usable, 0) AS usable,
  CASE
    WHEN file_text <> '' THEN nullif(min(file_no) OVER (PARTITION BY source, file_text), file_no)
  END AS copy_of,
  bool_or(coalesce(n_usable, 0) > 0) OVER (PARTITION BY source) AS source_usable
FROM files LEFT JOIN counts USING (source, file_no)
