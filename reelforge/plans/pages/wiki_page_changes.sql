WITH old_pages AS (SELECT url, min(ord) AS ord FROM ({{page_records}}) GROUP BY url),
new_pages AS ({{newest_delivered_pages}}),
old_cells AS (
  SELECT url, key_name, items AS old_items
  FROM ({{tabulate_wiki_records}}) JOIN old_pages USING (ord)
  WHERE url IN (SELECT url FROM new_pages)
), new_cells AS (
  WITH wiki_records AS (SELECT ord, page_json FROM new_pages)
  SELECT url, key_name, items AS new_items
  FROM ({{tabulate_wiki_records}}) JOIN new_pages USING (ord)
  WHERE url IN (SELECT url FROM old_pages)
)
SELECT url, key_name,
  CASE WHEN old_items IS NULL THEN 'added' WHEN new_items IS NULL THEN 'removed' ELSE 'changed' END
    AS change_kind,
  old_items, new_items
FROM old_cells FULL JOIN new_cells USING (url, key_name)
WHERE old_items IS DISTINCT FROM new_items
