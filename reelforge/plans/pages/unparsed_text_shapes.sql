WITH failed AS (
  SELECT ord,
    CASE WHEN box_office IS NULL THEN texts.box_office END AS box_office,
    CASE WHEN budget IS NULL THEN texts.budget END AS budget,
    CASE WHEN release_date IS NULL THEN texts.release_date END AS release_date,
    CASE WHEN running_time = 0 THEN texts.running_time END AS running_time
  FROM ({{parsed_pages}})
)
SELECT field, regexp_replace(text, '\d+', '9', 'g') AS shape,
  count(*) AS records, min(ord) AS first_ord, arg_min(text, ord) AS example
FROM failed UNPIVOT (text FOR field IN (box_office, budget, release_date, running_time))
GROUP BY ALL
