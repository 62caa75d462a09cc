-- What approx_key_cardinality estimates.
SELECT key_name, count(*) AS cells, count(DISTINCT items) AS distinct_values
FROM ({{tabulate_wiki_records}})
GROUP BY key_name
