WITH observed AS (
  SELECT id, exported_at, struct_pack(budget, revenue, runtime, release_date) AS tracked
  FROM ({{film_observations}})
  QUALIFY ord = max(ord) OVER (PARTITION BY id, exported_at)
), opening AS (
  FROM observed
  QUALIFY tracked IS DISTINCT FROM
    lag(tracked) OVER (PARTITION BY id ORDER BY exported_at NULLS FIRST)
)
SELECT id, row_number() OVER in_time AS version, tracked.*, exported_at AS valid_from,
  lead(exported_at) OVER in_time AS valid_to
FROM opening
WINDOW in_time AS (PARTITION BY id ORDER BY exported_at NULLS FIRST)
