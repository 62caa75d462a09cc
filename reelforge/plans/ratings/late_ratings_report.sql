WITH lags AS (
  SELECT max(rated_epoch) OVER (ORDER BY ord) - rated_epoch AS lag
  FROM film_ratings
  WHERE rated_epoch IS NOT NULL
)
SELECT
  CASE
    WHEN lag = 0 THEN 'in_order'
    WHEN lag <= 3600 THEN 'hour'
    WHEN lag <= 86400 THEN 'day'
    WHEN lag <= 2592000 THEN 'month'
    ELSE 'longer'
  END AS lateness,
  count(*) AS ratings, max(lag) AS max_lag_seconds, count(*) / (SELECT count(*) FROM lags) AS share
FROM lags
GROUP BY lateness
