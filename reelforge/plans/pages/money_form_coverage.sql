WITH kept AS (FROM ({{money_tokens}}) SEMI JOIN ({{dedup_wiki_films}}) USING (ord))
SELECT field, count(ord) AS texts,
  count(*) FILTER (has_words) AS in_words,
  count(*) FILTER (has_digits) AS in_digits,
  count(*) FILTER (has_words AND has_digits) AS in_both,
  count(*) FILTER (NOT has_words AND NOT has_digits) AS in_neither
FROM (VALUES ('box_office'), ('budget')) AS fields (field) LEFT JOIN kept USING (field)
GROUP BY field
