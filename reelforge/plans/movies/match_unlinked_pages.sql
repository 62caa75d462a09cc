WITH titled AS (
  SELECT ord, id, year(release_date) AS year,
    regexp_replace(lower(split_part(title, ' (', 1)), '[^\p{L}\p{Nd}]', '', 'g') AS key
  FROM (
    SELECT ord, NULL AS id, title, release_date
    FROM ({{page_records}}) JOIN ({{parse_release_date}}) USING (ord)
    WHERE verdict = 'no_link' OR (verdict = 'film' AND imdb_id IS NULL)
    UNION ALL SELECT NULL, id, title, release_date FROM ({{first_film_rows}})
  )
  WHERE key <> ''
), compared AS (
  SELECT page.ord, film.id, page.key AS a, film.key AS b, abs(page.year - film.year) AS year_gap
  FROM titled AS page JOIN titled AS film ON film.year BETWEEN page.year - 1 AND page.year + 1
  WHERE page.ord IS NOT NULL AND film.id IS NOT NULL
)
-- One edit apart: equal before some character, and equal again once it is skipped.
SELECT ord, id, (a <> b)::BIGINT AS edits, year_gap
FROM compared
WHERE list_bool_or(list_transform(
  range(length(a) + 1),
  lambda n: left(a, n) = left(b, n) AND (
    a[n + 2:] = b[n + 2:] OR a[n + 1:] = b[n + 2:] OR a[n + 2:] = b[n + 1:]
  )
))
QUALIFY row_number() OVER (PARTITION BY ord ORDER BY edits, year_gap, id) = 1
