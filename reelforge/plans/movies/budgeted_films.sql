-- One movie per film id, if it has a release date and a budget.
FROM ({{merged_movies}})
WHERE metadata_ord IN (SELECT ord FROM ({{first_film_rows}}))
  AND release_date IS NOT NULL AND budget > 0
