WITH movies AS (SELECT * EXCLUDE (page_ord, metadata_ord) FROM ({{merged_movies}})),
distinct_values AS (
  FROM (SELECT count(DISTINCT [COLUMNS(*)]) FROM movies)
  UNPIVOT (distinct_values FOR column_name IN (COLUMNS(*)))
), null_rows AS (
  FROM (SELECT count(*) - count(COLUMNS(*)) FROM movies)
  UNPIVOT (null_rows FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, d.distinct_values, n.null_rows, d.distinct_values = 1 AS is_constant
FROM distinct_values AS d JOIN null_rows AS n USING (column_name)
