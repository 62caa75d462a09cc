WITH both_inputs AS (FROM film_ratings UNION ALL BY NAME FROM ({{read_rating_lines}})),
growth AS (
  SELECT movie_id,
    count(user_id) FILTER (status = 'ok' AND rating * 2 IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)) AS added
  FROM both_inputs
  GROUP BY movie_id
)
FROM (WITH film_ratings AS (FROM both_inputs) FROM ({{rating_histogram}}))
JOIN growth USING (movie_id)
