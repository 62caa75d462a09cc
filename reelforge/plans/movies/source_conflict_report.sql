WITH pairs AS ({{merged_pairs}}),
numbers (field, own, other) AS (
  SELECT 'runtime', metadata.runtime, page.running_time FROM pairs
  UNION ALL SELECT 'budget', metadata.budget, page.budget FROM pairs
  UNION ALL SELECT 'revenue', metadata.revenue, page.box_office FROM pairs
), compared (field, in_metadata, in_page, same, is_zero) AS (
  SELECT field, coalesce(own, 0) <> 0, coalesce(other, 0) <> 0, abs(own - other) <= 0.01, own = 0
  FROM numbers
  UNION ALL
  SELECT 'release_date', metadata.release_date IS NOT NULL, page.release_date IS NOT NULL,
    metadata.release_date = page.release_date, false
  FROM pairs
  UNION ALL
  SELECT 'title', metadata.title IS NOT NULL, page.title IS NOT NULL,
    metadata.title = page.title, false
  FROM pairs
)
SELECT field,
  count(*) FILTER (in_metadata AND in_page AND same) AS agree,
  count(*) FILTER (in_metadata AND in_page AND NOT same) AS disagree,
  count(*) FILTER (in_metadata AND NOT in_page) AS metadata_only,
  count(*) FILTER (NOT in_metadata AND in_page) AS page_only,
  count(*) FILTER (NOT in_metadata AND NOT in_page) AS neither,
  count(*) FILTER (is_zero AND in_page) AS filled
FROM (SELECT unnest(['runtime', 'budget', 'revenue', 'release_date', 'title']) AS field)
LEFT JOIN compared USING (field)
GROUP BY field
