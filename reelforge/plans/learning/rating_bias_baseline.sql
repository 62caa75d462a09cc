-- Odd steps fit the films and even steps the users.
WITH RECURSIVE latest AS (SELECT *, avg(rating) OVER () AS mean FROM ({{current_ratings}})),
links AS (
  SELECT 'film' AS kind, movie_id AS entity_id, user_id AS other_id, 10 AS prior, rating, mean
  FROM latest
  UNION ALL SELECT 'user', user_id, movie_id, 5, rating, mean FROM latest
), fits (step, kind, entity_id, ratings, bias) AS (
  SELECT DISTINCT 0, 'user', user_id, 0::BIGINT, 0::DOUBLE FROM latest
  UNION ALL
  SELECT step + 1, links.kind, links.entity_id, count(*),
    sum(rating - mean - bias) / (prior + count(*))
  FROM fits JOIN links ON other_id = fits.entity_id AND links.kind <> fits.kind
  WHERE step < 20
  GROUP BY step, links.kind, links.entity_id, prior
)
SELECT kind, entity_id, ratings, (SELECT min(mean) FROM latest) + bias AS adjusted_mean
FROM fits
WHERE step >= 19
