SELECT user_id, movie_id, rating, rated_epoch,
  CASE
    WHEN line_no IS NULL THEN 'kept'
    WHEN bool_or(line_no IS NULL) OVER (PARTITION BY user_id, movie_id) THEN 'replaced'
    ELSE 'inserted'
  END AS action
FROM (FROM ({{current_ratings}}) UNION ALL BY NAME FROM ({{valid_feed_ratings}}))
QUALIFY row_number() OVER (
  PARTITION BY user_id, movie_id ORDER BY rated_epoch DESC, line_no DESC NULLS LAST
) = 1
