SELECT ord, field,
  try_cast(regexp_replace(token, '[^\d.]', '', 'g') AS DOUBLE)
    * CASE WHEN token ILIKE '%mill%' THEN 1e6 WHEN token ILIKE '%bill%' THEN 1e9 ELSE 1 END
    AS amount
FROM ({{money_tokens}})
