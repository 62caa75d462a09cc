SELECT page.ord AS page_ord, metadata.ord AS metadata_ord, page.imdb_id,
  page.title AS page_title, metadata.title AS metadata_title,
  page.release_date AS page_date, metadata.release_date AS metadata_date,
  page_date - metadata_date AS gap_days
FROM ({{merged_pairs}})
WHERE abs(gap_days) > 730
