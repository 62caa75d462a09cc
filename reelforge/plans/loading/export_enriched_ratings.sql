WITH films AS (
  FROM ({{merged_movies}}) QUALIFY metadata_ord = min(metadata_ord) OVER (PARTITION BY kaggle_id)
)
SELECT ord, user_id, movie_id, rating, year(rated_at)::INT AS rated_year,
  imdb_id, title, release_date, budget, director
FROM ({{timed_ratings}}) LEFT JOIN films ON movie_id = kaggle_id
