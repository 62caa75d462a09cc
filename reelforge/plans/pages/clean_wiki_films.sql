SELECT ord, imdb_id, url, title, imdb_link, box_office, budget, release_date, running_time, country,
  distributor, producers, director, editors, writers, composers, production_companies, starring,
  cinematography, language, based_on
FROM ({{parsed_pages}})
WHERE verdict = 'film'
QUALIFY ord = min(ord) OVER (PARTITION BY imdb_id)
