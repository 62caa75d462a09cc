FROM ({{timed_ratings}})
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_epoch IS NOT NULL
  AND rating * 2 IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)
