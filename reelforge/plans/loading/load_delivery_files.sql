WITH wiki_records AS (SELECT ord, page_json FROM ({{delivered_page_records}})),
film_metadata AS (SELECT row_number() OVER () AS ord, * FROM ({{read_metadata_files}})),
film_ratings AS (FROM ({{read_rating_lines}}) WHERE status = 'ok')
FROM ({{movies_with_ratings}})
