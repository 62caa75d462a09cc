SELECT imdb_id, regexp_extract(imdb_link, 'tt\d{7,}') AS full_id, count(*) AS records,
  min(ord) AS first_ord, min(ord) = min(min(ord)) OVER (PARTITION BY imdb_id) AS survives
FROM ({{page_records}})
WHERE verdict = 'film' AND imdb_id IS NOT NULL
GROUP BY imdb_id, full_id
QUALIFY count(*) OVER (PARTITION BY imdb_id) > 1
