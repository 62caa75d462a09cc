WITH latest AS ({{current_ratings}}),
scores AS (
  SELECT movie_id, count(*) AS ratings,
    (sum(rating) + 25 * (SELECT avg(rating) FROM latest)) / (count(*) + 25) AS score
  FROM latest
  GROUP BY movie_id
)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY score DESC, movie_id) AS place,
  movie_id, title, ratings, score
FROM scores JOIN ({{genres_of_films}}) USING (movie_id) JOIN ({{first_film_rows}}) ON id = movie_id
QUALIFY place <= 10
