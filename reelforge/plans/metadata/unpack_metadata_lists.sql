WITH texts AS (
  SELECT id, field, text,
    regexp_replace(text, '''[^'']*''|"[^"]*"', 's', 'g') AS outline,
    regexp_extract_all(text, '\{(''[^'']*''|"[^"]*"|[^''"{}])*\}') AS objects
  FROM ({{first_film_rows}})
  UNPIVOT (text FOR field IN (
    genres, spoken_languages, production_companies, production_countries, belongs_to_collection
  ))
), names AS (
  SELECT id, field, generate_subscripts(objects, 1) - 1 AS position,
    regexp_extract(unnest(objects), '[{,] *[''"]name[''"]: *(''[^'']*''|"[^"]*")', 1) AS quoted
  FROM texts
  WHERE regexp_full_match(outline, '\[(\{[^{}]*\}(, *)?)*\]|\{[^{}]*\}')
)
SELECT id, field, quoted[2:-2] AS name, min(position) AS position
FROM names
WHERE quoted <> ''
GROUP BY ALL
