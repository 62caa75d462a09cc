SELECT movie_id, rated_at::DATE AS rating_day, title,
  count(*) AS ratings, avg(rating) AS mean_rating
FROM ({{valid_feed_ratings}}) LEFT JOIN ({{first_film_rows}}) ON id = movie_id
GROUP BY ALL
