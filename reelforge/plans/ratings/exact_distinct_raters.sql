-- What approx_distinct_raters estimates.
WITH rated AS (
  SELECT user_id, movie_id, unnest([strftime(rated_at, '%Y'), 'all']) AS period
  FROM ({{timed_ratings}})
  WHERE user_id IS NOT NULL AND year(rated_at) >= 1970
)
SELECT genre, period, count(*) AS ratings, count(DISTINCT user_id) AS raters
FROM (
  SELECT genre, period, user_id FROM rated JOIN ({{genres_of_films}}) USING (movie_id)
  UNION ALL SELECT 'all', period, user_id FROM rated
)
GROUP BY genre, period
