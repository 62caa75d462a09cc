SELECT id, imdb_id, title, budget, revenue, runtime, release_date, popularity, vote_average,
  vote_count, exported_at, action
FROM ({{film_catalogue}})
