WITH lines AS (
  SELECT DISTINCT line_no, regexp_replace(raw_line, '\r$', '') AS line FROM rating_lines
), judged AS (
  SELECT line_no,
    list_transform(split(line, ','), lambda f: regexp_replace(f, '^"(.*)"$', '\1')) AS fields,
    CASE
      WHEN coalesce(line, '') = '' THEN 'blank'
      WHEN line = 'userId,movieId,rating,timestamp' THEN 'header'
      WHEN len(fields) = 4
        AND regexp_full_match(fields[1], '\d{0,18}')
        AND regexp_full_match(fields[2], '\d{0,18}')
        AND regexp_full_match(fields[3], '(-?\d+(\.\d+)?)?')
        AND regexp_full_match(fields[4], '\d{0,10}') THEN 'ok'
      ELSE 'malformed'
    END AS status,
    CASE WHEN status = 'ok' THEN fields END AS accepted
  FROM lines
)
SELECT line_no, status,
  nullif(accepted[1], '')::BIGINT AS user_id,
  nullif(accepted[2], '')::BIGINT AS movie_id,
  nullif(accepted[3], '')::DOUBLE AS rating,
  nullif(accepted[4], '')::BIGINT AS rated_epoch
FROM judged
