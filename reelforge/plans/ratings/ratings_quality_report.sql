WITH checked AS (
  SELECT user_id IS NULL AS null_user,
    movie_id IS NULL AS null_movie,
    rating IS NULL AS null_rating,
    rated_epoch IS NULL AS null_time,
    rating * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10) AS off_scale,
    r.ord > min(r.ord) OVER (PARTITION BY user_id, movie_id, rating, rated_epoch) AS repeated_line,
    r.ord > min(r.ord) OVER (PARTITION BY user_id, movie_id)
      AND user_id IS NOT NULL AND movie_id IS NOT NULL AS repeated_pair,
    movie_id IS NOT NULL AND id IS NULL AS unknown_film,
    rated_epoch < epoch(release_date) AS before_release
  FROM film_ratings AS r LEFT JOIN ({{first_film_rows}}) ON id = movie_id
)
SELECT check_name, failing, (SELECT count(*) FROM film_ratings) AS total_rows
FROM (SELECT count(nullif(COLUMNS(*), false)) FROM checked)
UNPIVOT (failing FOR check_name IN (COLUMNS(*)))
