WITH stages (stage, verdicts) AS (VALUES
  ('raw', ['broken', 'no_director', 'no_link', 'series', 'film']),
  ('directed_and_linked', ['series', 'film']),
  ('films', ['film']),
  ('titles_folded', ['film'])
), entries AS (
  SELECT *, key_name IN ({{title_keys}}) AS is_title FROM ({{page_entries}})
), staged AS (
  SELECT stage, ord,
    CASE WHEN stage = 'titles_folded' AND is_title THEN 'alt_titles' ELSE key_name END AS name
  FROM stages
  LEFT JOIN ({{select_film_records}}) ON list_contains(verdicts, verdict)
  LEFT JOIN entries USING (ord)
)
SELECT stage, count(DISTINCT ord) AS records, count(DISTINCT name) AS key_count,
  list_sort(list_distinct(list(name))) AS key_names
FROM staged
GROUP BY stage
