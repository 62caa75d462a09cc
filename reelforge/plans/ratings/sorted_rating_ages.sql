-- The ages whose quantiles approx_rating_age_quantiles estimates.
SELECT year(release_date) AS release_year,
  list_sort(list(rated_epoch // 86400 - (release_date - DATE '1970-01-01'))) AS ages
FROM film_ratings JOIN ({{first_film_rows}}) ON id = movie_id
WHERE rated_epoch > 0 AND release_date IS NOT NULL
GROUP BY release_year
