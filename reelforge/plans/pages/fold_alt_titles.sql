SELECT ord, key_name AS label, items AS titles
FROM ({{page_entries}}) JOIN ({{select_film_records}}) USING (ord)
WHERE verdict = 'film' AND key_name IN ({{title_keys}})
