WITH days AS (
  SELECT movie_id, rated_on AS rating_day, count(*) AS ratings, avg(rating) AS mean_rating,
    avg((rating IN (0.5, 5.0))::INT) AS extreme_share
  FROM ({{valid_ratings}})
  WHERE rated_epoch > 0 AND rated_on IS NOT NULL
  GROUP BY movie_id, rating_day
), compared AS (
  SELECT movie_id, rating_day, ratings,
    (
      SELECT coalesce(sum(ratings), 0)::BIGINT FROM days AS earlier
      WHERE earlier.movie_id = day.movie_id AND day.rating_day - earlier.rating_day BETWEEN 1 AND 28
    ) AS prior_ratings,
    mean_rating, extreme_share
  FROM days AS day
  WHERE ratings >= 10
)
FROM compared WHERE 28 * ratings > 5 * prior_ratings
