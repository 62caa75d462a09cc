SELECT row_number() OVER (ORDER BY ord) - 1 AS "index", user_id, movie_id, rating, rated_at
FROM ({{timed_ratings}})
