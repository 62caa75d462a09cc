WITH matches AS (
  SELECT ord, texts.running_time AS text,
    regexp_extract(
      regexp_replace(text, '[\s\v\x{85}\p{Z}]', ' ', 'g'),
      '(\d+) *ho?u?r?s? *(\d*)|(\d+) *m', ['hours', 'minutes', 'lone_minutes']
    ) AS parts
  FROM ({{page_fields}})
)
SELECT ord,
  CASE
    WHEN text IS NULL THEN NULL
    WHEN try_cast(parts.lone_minutes AS DOUBLE) > 0 THEN try_cast(parts.lone_minutes AS DOUBLE)
    ELSE 60 * coalesce(try_cast(parts.hours AS DOUBLE), 0)
      + coalesce(try_cast(parts.minutes AS DOUBLE), 0)
  END AS running_time
FROM matches
