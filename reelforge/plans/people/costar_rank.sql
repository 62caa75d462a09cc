WITH RECURSIVE casts AS (FROM ({{film_credits}}) WHERE role = 'starring'),
edges AS (
  SELECT DISTINCT a.person, b.person AS other FROM casts AS a JOIN casts AS b USING (imdb_id)
), actors AS (
  SELECT person, count(*) - 1 AS costars, count(*) OVER () AS n FROM edges GROUP BY person
), ranks (step, person, costars, score) AS (
  SELECT 0, person, costars, 1 / n FROM actors
  UNION ALL
  SELECT step + 1, actors.person, actors.costars,
    0.15 / n + 0.85 * (
      sum(if(edges.person = other, 0, score / previous.costars)) + min(stranded) / n
    )
  FROM (SELECT *, sum(if(costars = 0, score, 0)) OVER () AS stranded FROM ranks) AS previous
  JOIN edges ON other = previous.person
  JOIN actors ON actors.person = edges.person
  WHERE step < 20
  GROUP BY step, actors.person, actors.costars, n
)
SELECT person, costars, score FROM ranks WHERE step = 20
