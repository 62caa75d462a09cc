WITH film_ratings AS (SELECT line_no AS ord, * FROM ({{read_rating_lines}}))
FROM ({{valid_ratings}})
