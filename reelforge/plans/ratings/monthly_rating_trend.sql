SELECT movie_id, rated_on - (day(rated_on) - 1)::INT AS month_start, count(*) AS ratings,
  avg(rating) AS mean_rating, (sum(count(*)) OVER so_far)::BIGINT AS running_ratings,
  sum(sum(rating)) OVER so_far / sum(count(*)) OVER so_far AS running_mean
FROM ({{valid_ratings}})
GROUP BY movie_id, month_start
WINDOW so_far AS (PARTITION BY movie_id ORDER BY month_start)
