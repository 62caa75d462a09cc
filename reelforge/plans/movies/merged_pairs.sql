SELECT page, metadata
FROM ({{clean_wiki_films}}) AS page JOIN ({{clean_metadata}}) AS metadata
  ON page.imdb_id = metadata.imdb_id
