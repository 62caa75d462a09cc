SELECT movie_id, count(*) AS raters, avg(rating) AS mean_rating, median(rating) AS median_rating,
  stddev_samp(rating) AS stddev_rating, avg((rating >= 4)::INT) AS liked_share
FROM ({{current_ratings}})
GROUP BY movie_id
