SELECT movie_id,
  if(movie_id IN (SELECT id FROM ({{first_film_rows}})), 'no_page', 'no_metadata') AS reason,
  count(*) AS ratings, count(DISTINCT user_id) AS raters
FROM film_ratings ANTI JOIN ({{build_movies}}) ON movie_id = kaggle_id
WHERE movie_id IS NOT NULL
GROUP BY movie_id
