WITH kept AS ({{dedup_wiki_films}}),
entries AS (
  SELECT *, key_name IN ({{title_keys}}) AS is_title
  FROM ({{page_entries}}) SEMI JOIN kept USING (ord)
), cells AS (
  SELECT ord, CASE WHEN is_title THEN 'alt_titles' ELSE coalesce(keys[-1], key_name) END AS name,
    arg_min(is_title OR items IS NOT NULL, coalesce(list_position(keys, key_name), -is_title::INT))
      AS is_filled
  FROM entries LEFT JOIN ({{field_keys}}) ON list_contains(keys, key_name)
  WHERE key_name <> 'imdb_id'
  GROUP BY ALL
  UNION ALL SELECT ord, 'imdb_id', imdb_id IS NOT NULL FROM kept
  UNION ALL SELECT NULL, 'imdb_id', false
), counts AS (
  SELECT name, (SELECT count(*) FROM kept) AS total_rows, count(*) FILTER (is_filled) AS filled
  FROM cells
  GROUP BY name
)
SELECT name AS column_name, total_rows, total_rows - filled AS null_rows,
  10 * null_rows < 9 * total_rows AS kept
FROM counts
