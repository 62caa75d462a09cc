SELECT user_id, movie_id, rating, rated_epoch,
  count(*) OVER (PARTITION BY user_id, movie_id) AS versions
FROM ({{valid_ratings}})
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_epoch DESC, ord DESC) = 1
