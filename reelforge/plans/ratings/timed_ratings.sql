SELECT *,
  CASE WHEN rated_epoch BETWEEN -62135596800 AND 253402300799
    THEN make_timestamp(rated_epoch * 1000000)
  END AS rated_at,
  CASE WHEN abs(floor(rated_epoch / 86400)) <= 2147483616
    THEN DATE '1970-01-01' + floor(rated_epoch / 86400)::INT
  END AS rated_on
FROM film_ratings
