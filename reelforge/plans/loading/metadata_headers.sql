-- The accepted files, and where their headers put each column.
SELECT file_no,
  list_transform([
    'adult', 'id', 'imdb_id', 'title', 'budget', 'revenue', 'runtime', 'release_date', 'video',
    'popularity', 'vote_average', 'vote_count', 'original_title', 'original_language', 'tagline',
    'overview', 'belongs_to_collection', 'genres', 'spoken_languages', 'production_companies',
    'production_countries'
  ], lambda name: list_position(cells, name)) AS places
FROM ({{metadata_file_records}})
WHERE position = -1 AND list_count(places) = 21
