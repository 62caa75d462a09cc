WITH scraped AS (SELECT ord, url, page_json FROM wiki_records JOIN ({{page_records}}) USING (ord)),
rescraped AS ({{newest_delivered_pages}}),
pages AS (
  SELECT ord AS old_place, NULL AS new_place, page_json FROM scraped ANTI JOIN rescraped USING (url)
  UNION ALL
  SELECT (SELECT min(ord) FROM scraped WHERE scraped.url = rescraped.url), ord, page_json
  FROM rescraped
), catalogue AS ({{film_catalogue}})
FROM (
  WITH wiki_records AS (
    SELECT row_number() OVER (ORDER BY old_place NULLS LAST, new_place) AS ord, page_json FROM pages
  ), film_metadata AS (
    SELECT id AS ord, 'False' AS adult, COLUMNS(* EXCLUDE ord)::VARCHAR FROM catalogue
  )
  FROM ({{build_movies}})
)
