WITH figures AS (
  SELECT metadata.ord AS metadata_ord, page.ord AS page_ord, page.imdb_id,
    unnest(['runtime', 'budget', 'revenue']) AS field,
    unnest([metadata.runtime, metadata.budget, metadata.revenue]) AS metadata_value,
    unnest([page.running_time, page.budget, page.box_office]) AS page_value
  FROM ({{merged_pairs}})
)
SELECT *, if(metadata_value = 0, page_value, metadata_value) AS value,
  CASE WHEN metadata_value <> 0 THEN 'metadata' WHEN value IS NOT NULL THEN 'page' ELSE 'none' END
    AS source
FROM figures
