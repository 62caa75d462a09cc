SELECT ord, imdb_id, url, count(*) OVER (PARTITION BY imdb_id) AS copies
FROM ({{page_records}})
WHERE verdict = 'film'
QUALIFY ord = min(ord) OVER (PARTITION BY imdb_id)
