-- The current ratings, and whether each is held out from training.
SELECT user_id, movie_id, rating,
  count(*) OVER (PARTITION BY user_id) >= 5
    AND row_number() OVER (PARTITION BY user_id ORDER BY rated_epoch DESC, movie_id DESC) = 1
    AS is_held_out
FROM ({{current_ratings}})
