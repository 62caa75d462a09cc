WITH pages AS ({{select_film_records}}), movies AS ({{build_movies}})
SELECT 'pages_read' AS stage, count(*) AS row_count FROM wiki_records
UNION ALL SELECT 'pages_directed_and_linked', count(*)
  FROM pages WHERE verdict IN ('film', 'series')
UNION ALL SELECT 'pages_films', count(*) FROM pages WHERE verdict = 'film'
UNION ALL SELECT 'pages_kept', count(*) FROM ({{dedup_wiki_films}})
UNION ALL SELECT 'metadata_read', count(*) FROM film_metadata
UNION ALL SELECT 'metadata_kept', count(*) FROM ({{clean_metadata}})
UNION ALL SELECT 'movies', count(*) FROM movies
UNION ALL SELECT 'ratings_read', count(*) FROM film_ratings
UNION ALL SELECT 'ratings_of_movies', count(*)
  FROM film_ratings SEMI JOIN movies ON movie_id = kaggle_id
