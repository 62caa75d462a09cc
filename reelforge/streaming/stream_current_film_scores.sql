SELECT movie_id, count(*) AS raters, avg(rating) AS mean_rating, max(rated_epoch) AS last_epoch
FROM ({{current_ratings}})
GROUP BY movie_id
