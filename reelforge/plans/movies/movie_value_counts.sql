WITH lists AS (
  SELECT
    list_filter([COLUMNS([
      'imdb_id', 'title', 'original_title', 'tagline', 'belongs_to_collection', 'wikipedia_url',
      'imdb_link', 'genres', 'original_language', 'overview', 'spoken_languages',
      'production_companies', 'production_countries', 'video'
    ])::VARCHAR], lambda item: item IS NOT NULL).nullif([]),
    country, distributor, producers, director, starring, cinematography, editors, writers,
    composers, based_on
  FROM ({{merged_movies}})
)
SELECT column_name, items, count(*) AS row_count,
  rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS frequency_rank
FROM lists UNPIVOT INCLUDE NULLS (items FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, items
