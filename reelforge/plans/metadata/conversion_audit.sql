WITH names AS (
  SELECT unnest([
    'id', 'budget', 'vote_count', 'revenue', 'runtime', 'popularity', 'vote_average', 'release_date'
  ]) AS column_name
), raw AS (
  FROM (FROM film_metadata WHERE adult = 'False')
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE ord)))
), typed AS (
  FROM (SELECT ord, COLUMNS(* EXCLUDE ord)::VARCHAR FROM ({{clean_metadata}}))
  UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE ord)))
), cells AS (
  SELECT *, cell IS NOT NULL AND value IS NULL AS has_failed
  FROM raw LEFT JOIN typed USING (ord, column_name)
)
SELECT column_name, count(ord) - count(cell) AS missing, count(*) FILTER (has_failed) AS failed,
  count(value) AS converted, min(ord) FILTER (has_failed) AS first_bad_ord,
  arg_min(cell, ord) FILTER (has_failed) AS first_bad_value
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
