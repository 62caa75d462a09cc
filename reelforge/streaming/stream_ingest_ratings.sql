SELECT DISTINCT line_no, user_id, movie_id, rating,
  make_timestamp(rated_epoch * 1000000) AS rated_at, received_at
FROM ({{read_rating_lines}}) JOIN rating_lines USING (line_no)
WHERE status = 'ok'
