SELECT movie_id, count(*) AS estimated_ratings, (sum(count(*)) OVER ())::BIGINT AS total_ratings
FROM film_ratings
WHERE movie_id IS NOT NULL
GROUP BY movie_id
QUALIFY estimated_ratings * 1000 >= total_ratings
