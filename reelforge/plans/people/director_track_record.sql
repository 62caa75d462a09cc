WITH films AS (
  SELECT person, kaggle_id, min(release_date) AS earliest, max(release_date) AS latest
  FROM ({{film_credits}}) JOIN ({{build_movies}}) USING (imdb_id)
  WHERE role = 'director' AND kaggle_id IS NOT NULL
  GROUP BY person, kaggle_id
)
SELECT person AS director, count(DISTINCT kaggle_id) AS films,
  min(earliest) AS first_release, max(latest) AS last_release,
  count(rating) AS ratings, count(DISTINCT user_id) AS raters, avg(rating) AS mean_rating
FROM films LEFT JOIN ({{current_ratings}}) ON movie_id = kaggle_id
GROUP BY person
