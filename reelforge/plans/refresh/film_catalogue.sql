SELECT *,
  CASE
    WHEN exported_at IS NULL THEN 'kept'
    WHEN bool_or(exported_at IS NULL) OVER (PARTITION BY id) THEN 'replaced'
    ELSE 'inserted'
  END AS action
FROM ({{film_observations}})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC NULLS LAST, ord DESC) = 1
