WITH films AS (FROM ({{parsed_pages}}) WHERE verdict = 'film'),
loaded (ord, field, text, loaded_number, loaded_date) AS (
  SELECT ord, 'box_office', texts.box_office, box_office, NULL FROM films
  UNION ALL SELECT ord, 'budget', texts.budget, budget, NULL FROM films
  UNION ALL SELECT ord, 'running_time', texts.running_time, running_time, NULL FROM films
  UNION ALL SELECT ord, 'release_date', texts.release_date, NULL, release_date FROM films
), matched AS (
  SELECT *, regexp_replace(text, '[\s\v\x{85}\p{Z}]', ' ', 'g') AS spaced,
    regexp_extract(
      regexp_replace(lower(spaced), '\[\d+\] *', '', 'g'),
      '\$ *(?:\d+(?:[,.]\d+)* *(?:[mb]illi?on *)?[-—–] *\$? *)?'
        || '(\d+(?:[,.]\d+)*) *([mb]illi?on|[mb]n?\b)?',
      ['number', 'scale']
    ) AS amount,
    regexp_extract(
      lower(spaced), '(\d+(?:\.\d+)?) *h[a-z]*[ ,.]*(?:and )?(\d*)|(\d+(?:\.\d+)?) *m',
      ['hours', 'minutes', 'lone_minutes']
    ) AS duration,
    regexp_extract(spaced, replace(
      '(MONTH) \d\d?, \d{4}|(\d\d? )?(MONTH) \d{4}|\d{4}([-/.]\d\d[-/.]\d\d)?', 'MONTH',
      'January|February|March|April|May|June|July|August|September|October|November|December'
    )).translate('/.', '--') AS day
  FROM loaded
)
SELECT ord, field, text, loaded_number,
  CASE
    WHEN field = 'release_date' THEN NULL
    WHEN field = 'running_time' THEN coalesce(
      60 * try_cast(duration.hours AS DOUBLE) + coalesce(try_cast(duration.minutes AS DOUBLE), 0),
      try_cast(duration.lone_minutes AS DOUBLE)
    )
    WHEN amount.scale <> ''
      THEN try_cast(replace(amount.number, ',', '') AS DOUBLE) * if(amount.scale[1] = 'm', 1e6, 1e9)
    ELSE try_cast(regexp_replace(amount.number, '[,.](\d{3})\b', '\1', 'g') AS DOUBLE)
  END AS careful_number,
  loaded_date,
  CASE WHEN field = 'release_date' AND NOT contains(day, '0000')
    THEN try(try_strptime(day, ['%B %d, %Y', '%d %B %Y', '%B %Y', '%Y-%m-%d', '%Y'])::DATE)
  END AS careful_date
FROM matched
WHERE (careful_number IS NOT NULL AND careful_number IS DISTINCT FROM loaded_number)
  OR (careful_date IS NOT NULL AND careful_date IS DISTINCT FROM loaded_date)
