WITH old_pages AS (SELECT map_keys(page) AS keys FROM ({{page_records}}) WHERE verdict <> 'broken'),
new_pages AS (SELECT key_names AS keys FROM ({{delivered_page_records}})),
counts AS (
  SELECT key_name,
    count(*) FILTER (is_old) AS old_records, count(*) FILTER (NOT is_old) AS new_records
  FROM (
    SELECT unnest(keys) AS key_name, true AS is_old FROM old_pages
    UNION ALL SELECT unnest(keys), false FROM new_pages
  )
  GROUP BY key_name
), shares AS (
  SELECT *,
    old_records / (SELECT nullif(count(*), 0) FROM old_pages) AS old_share,
    new_records / (SELECT nullif(count(*), 0) FROM new_pages) AS new_share
  FROM counts
)
SELECT *,
  CASE
    WHEN old_records = 0 THEN 'new'
    WHEN new_records = 0 THEN 'gone'
    WHEN old_share > 2 * new_share OR new_share > 2 * old_share THEN 'shifted'
    ELSE 'steady'
  END AS status
FROM shares
