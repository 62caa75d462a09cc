WITH kept AS (FROM film_metadata WHERE adult = 'False'),
integers AS (
  SELECT ord,
    try_cast(regexp_extract(COLUMNS('^(id|budget|vote_count)$'), '^ *([+-]?\d+) *$', 1) AS BIGINT)
  FROM kept
), numbers AS (
  SELECT ord,
    nullif(nullif(try_cast(regexp_extract(
      COLUMNS('^(revenue|runtime|popularity|vote_average)$'),
      '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
    ) AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)
  FROM kept
)
SELECT ord, integers.id, imdb_id, title, integers.budget, numbers.revenue, numbers.runtime,
  CASE WHEN regexp_full_match(release_date, ' *\d{4}-\d\d-\d\d *') AND trim(release_date) >= '0001'
    THEN try_cast(trim(release_date) AS DATE)
  END AS release_date,
  video IS NOT DISTINCT FROM 'True' AS video,
  numbers.popularity, numbers.vote_average, integers.vote_count, original_title, original_language,
  tagline, overview, belongs_to_collection, genres, spoken_languages, production_companies,
  production_countries
FROM kept JOIN integers USING (ord) JOIN numbers USING (ord)
