SELECT row_number() OVER (ORDER BY page_ord, metadata_ord) - 1 AS "index",
  * EXCLUDE (page_ord, metadata_ord, video),
  (SELECT count(*) FROM film_ratings WHERE movie_id = kaggle_id) AS stored_ratings
FROM ({{merged_movies}})
