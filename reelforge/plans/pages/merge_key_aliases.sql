SELECT ord, writers, release_text, composers, producers, production_companies, country, director,
  distributor, editors, running_time_text
FROM ({{page_fields}})
WHERE verdict = 'film'
