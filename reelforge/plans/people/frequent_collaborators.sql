WITH worked AS (
  SELECT imdb_id, person, count(*) OVER (PARTITION BY person) AS films
  FROM ({{film_credits}})
  GROUP BY imdb_id, person
)
SELECT a.person AS person_a, b.person AS person_b, count(*) AS shared_films,
  a.films AS films_a, b.films AS films_b
FROM worked AS a JOIN worked AS b ON a.imdb_id = b.imdb_id AND a.person < b.person
GROUP BY ALL
HAVING count(*) >= 2
