WITH cells AS (
  SELECT imdb_id, field, ord, items
  FROM ({{page_entries}})
  JOIN ({{page_records}}) USING (ord)
  JOIN ({{field_keys}}) ON list_contains(keys, key_name)
  WHERE verdict = 'film'
  QUALIFY row_number() OVER (PARTITION BY ord, field ORDER BY list_position(keys, key_name)) = 1
)
SELECT imdb_id, field, kept.ord AS kept_ord, min(cells.ord) AS repeat_ord,
  arg_min(cells.items, cells.ord) AS items, count(*) AS repeats
FROM cells JOIN ({{dedup_wiki_films}}) AS kept USING (imdb_id)
WHERE cells.items IS NOT NULL
GROUP BY imdb_id, field, kept.ord
HAVING repeat_ord <> kept_ord
