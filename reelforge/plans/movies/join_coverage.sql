SELECT imdb_id, min(page.ord) AS page_ord, count(metadata.ord) AS metadata_rows,
  count(DISTINCT id) AS film_ids,
  CASE
    WHEN metadata_rows = 0 THEN 'page_only'
    WHEN page_ord IS NULL THEN 'metadata_only'
    WHEN metadata_rows = 1 THEN 'matched'
    ELSE 'multiplied'
  END AS status
FROM ({{dedup_wiki_films}}) AS page FULL JOIN ({{clean_metadata}}) AS metadata USING (imdb_id)
WHERE imdb_id IS NOT NULL
GROUP BY imdb_id
