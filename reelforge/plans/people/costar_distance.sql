WITH RECURSIVE casts AS (FROM ({{film_credits}}) WHERE role = 'starring'),
busiest AS (SELECT person FROM casts GROUP BY person ORDER BY count(*) DESC, person LIMIT 1),
reached (person, hops) USING KEY (person) AS (
  SELECT person, 0::BIGINT FROM busiest
  UNION ALL
  SELECT DISTINCT b.person, hops + 1
  FROM reached JOIN casts AS a USING (person) JOIN casts AS b USING (imdb_id)
  WHERE b.person NOT IN (SELECT person FROM recurring.reached)
)
SELECT DISTINCT person, (FROM busiest) AS centre, hops FROM casts LEFT JOIN reached USING (person)
