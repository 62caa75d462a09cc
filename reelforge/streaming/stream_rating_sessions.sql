WITH gaps AS (
  SELECT user_id, rated_epoch,
    rated_epoch - lag(rated_epoch) OVER (PARTITION BY user_id ORDER BY rated_epoch) AS gap
  FROM film_ratings
  WHERE user_id IS NOT NULL AND rated_epoch > 0
), numbered AS (
  SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY rated_epoch) AS sitting
  FROM gaps
)
SELECT user_id, min(rated_epoch) AS start_epoch, max(rated_epoch) AS end_epoch, count(*) AS ratings
FROM numbered
GROUP BY user_id, sitting
