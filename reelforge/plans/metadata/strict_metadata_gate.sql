SELECT ord, raw.id AS raw_id,
  list_filter([
    CASE WHEN typed.budget IS NULL THEN 'budget' END,
    CASE WHEN typed.id IS NULL AND raw.id IS NOT NULL THEN 'id' END,
    CASE WHEN typed.popularity IS NULL AND raw.popularity IS NOT NULL THEN 'popularity' END,
    CASE WHEN typed.release_date IS NULL AND raw.release_date IS NOT NULL THEN 'release_date' END
  ], lambda name: name IS NOT NULL) AS failed_columns
FROM film_metadata AS raw JOIN ({{clean_metadata}}) AS typed USING (ord)
WHERE len(failed_columns) > 0
