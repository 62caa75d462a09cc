-- Both money forms in each text. Lacking lookahead, a last group of digits that stands before
-- ' million' or ' billion' is marked with a § so that the digit form cannot take it.
WITH texts AS (
  SELECT ord, field, text AS cited,
    CASE field WHEN 'budget' THEN regexp_replace(text, '\[\d+\] *', '', 'g') ELSE text END AS bare
  FROM ({{money_texts}})
), marked AS (
  SELECT ord, field,
    regexp_replace(
      replace(COLUMNS('cited|bare'), '§', '?'), '([,.]\d\d)(\d [mb]illion)', '\1§\2', 'gi'
    )
  FROM texts
)
SELECT ord, field,
  regexp_matches(cited, '\$ *\d+\.?[\d§]* *[mb]illi?on', 'i') AS has_words,
  regexp_matches(cited, '\$ *\d{1,3}([,.]\d{3})+') AS has_digits,
  regexp_extract(bare, '\$ *\d+\.?[\d§]* *[mb]illi?on|\$ *\d{1,3}([,.]\d{3})+', 0, 'i') AS token
FROM marked
