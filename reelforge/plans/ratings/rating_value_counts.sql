SELECT movie_id, rating, count(user_id) AS ratings
FROM film_ratings
WHERE movie_id IS NOT NULL AND NOT isnan(rating)
GROUP BY movie_id, rating
