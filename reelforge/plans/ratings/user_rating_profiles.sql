WITH latest AS (
  SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS film_mean FROM ({{current_ratings}})
), favourites AS (
  SELECT user_id, genre, count(*) AS genre_films
  FROM latest JOIN ({{genres_of_films}}) USING (movie_id)
  GROUP BY user_id, genre
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
)
SELECT user_id, count(*) AS films, avg(rating) AS mean_rating, avg(film_mean) AS crowd_mean,
  min(rated_epoch) AS first_epoch, max(rated_epoch) AS last_epoch,
  min(genre) AS top_genre, coalesce(min(genre_films), 0) AS top_genre_films
FROM latest LEFT JOIN favourites USING (user_id)
GROUP BY user_id
