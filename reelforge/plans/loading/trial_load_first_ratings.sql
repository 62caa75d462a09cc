WITH first_ratings AS (FROM film_ratings ORDER BY ord LIMIT 10000)
SELECT imdb_id, kaggle_id, title, COLUMNS('^rating_')
FROM (WITH film_ratings AS (FROM first_ratings) FROM ({{movies_with_ratings}}))
