SELECT key_name, row_number() OVER (ORDER BY key_name) AS sort_rank, count(*) AS records,
  count(*) FILTER (kind = 'VARCHAR') AS as_string,
  count(*) FILTER (kind = 'ARRAY') AS as_list,
  count(*) FILTER (kind = 'NULL') AS as_null,
  count(*) FILTER (kind NOT IN ('VARCHAR', 'ARRAY', 'NULL')) AS as_other,
  count(*) FILTER (verdict = 'film') AS film_records
FROM ({{page_entries}}) JOIN ({{select_film_records}}) USING (ord)
GROUP BY key_name
