WITH wiki_records AS (SELECT ord, page_json, file_no, position FROM ({{delivered_page_records}}))
SELECT file_no, position, imdb_id, url, box_office, budget, release_date, running_time
FROM wiki_records JOIN ({{clean_wiki_films}}) USING (ord)
