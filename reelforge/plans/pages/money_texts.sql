-- The money texts with ranges collapsed and all white space as plain spaces.
SELECT ord, field,
  regexp_replace(
    regexp_replace(text, '\$.*[-—–]([^a-z]|$)', '$\1', 'g'), '[\s\v\x{85}\p{Z}]', ' ', 'g'
  ) AS text
FROM (SELECT ord, texts.box_office, texts.budget FROM ({{page_fields}}))
UNPIVOT (text FOR field IN (box_office, budget))
