WITH tokens AS (
  SELECT ord,
    regexp_extract(
      regexp_replace(texts.release_date, '[\t\v\f\r\x{85}\p{Z}]', ' ', 'g'),
      replace(
        '(MONTH)\s[123]\d,\s\d{4}|\d{4}.[01]\d.[123]\d|(MONTH)\s\d{4}|\d{4}', 'MONTH',
        'January|February|March|April|May|June|July|August|September|October|November|December'
      )
    ) AS token
  FROM ({{page_fields}})
), dates AS (
  SELECT ord,
    CASE
      WHEN regexp_full_match(token, '\d{4}.{6}')
        THEN try(make_date(token[1:4]::INT, token[6:7]::INT, token[9:10]::INT))
      ELSE try(try_strptime(replace(token, chr(10), ' '), ['%B %d, %Y', '%B %Y', '%Y'])::DATE)
    END AS day
  FROM tokens
)
SELECT ord, CASE WHEN day >= DATE '0001-01-01' THEN day END AS release_date FROM dates
