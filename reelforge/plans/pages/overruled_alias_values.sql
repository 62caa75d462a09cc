WITH entries AS (
  SELECT ord, field, key_name, items,
    first_value(key_name) OVER strongest AS kept_key,
    coalesce(first_value(items) OVER strongest, []) AS kept_items
  FROM ({{page_entries}})
  JOIN ({{select_film_records}}) USING (ord)
  JOIN ({{field_keys}}) ON list_contains(keys, key_name)
  WHERE verdict = 'film'
  WINDOW strongest AS (PARTITION BY ord, field ORDER BY list_position(keys, key_name))
)
SELECT ord, field, kept_key, key_name AS lost_key,
  list_filter(
    items,
    lambda item, place: place = list_position(items, item) AND NOT list_contains(kept_items, item)
  ) AS lost_items
FROM entries
WHERE len(lost_items) > 0
