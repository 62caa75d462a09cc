WITH items AS (
  SELECT imdb_id, role, trim(unnest(names), ' ') AS person, generate_subscripts(names, 1) AS place
  FROM ({{clean_wiki_films}})
  UNPIVOT (names FOR role IN (
    director, producers, writers, starring, cinematography, editors, composers
  ))
  WHERE imdb_id IS NOT NULL
)
SELECT imdb_id, role, person,
  row_number() OVER (PARTITION BY imdb_id, role ORDER BY min(place)) AS billing
FROM items
WHERE left(person, 1) NOT IN ('', '[', '(')
GROUP BY imdb_id, role, person
