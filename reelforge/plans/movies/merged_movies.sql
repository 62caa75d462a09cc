-- The movies, followed by their video flag and the two rows that each was made from.
SELECT page.imdb_id, metadata.id AS kaggle_id, metadata.title, metadata.original_title,
  metadata.tagline, metadata.belongs_to_collection, page.url AS wikipedia_url, page.imdb_link,
  if(metadata.runtime = 0, page.running_time, metadata.runtime) AS runtime,
  if(metadata.budget = 0, page.budget, metadata.budget) AS budget,
  if(metadata.revenue = 0, page.box_office, metadata.revenue) AS revenue,
  metadata.release_date, metadata.popularity, metadata.vote_average, metadata.vote_count,
  metadata.genres, metadata.original_language, metadata.overview, metadata.spoken_languages,
  page.country, metadata.production_companies, metadata.production_countries, page.distributor,
  page.producers, page.director, page.starring, page.cinematography, page.editors, page.writers,
  page.composers, page.based_on,
  metadata.video, page.ord AS page_ord, metadata.ord AS metadata_ord
FROM ({{merged_pairs}})
