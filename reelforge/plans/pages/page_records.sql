-- Every page as a map from key to value, with its verdict and its plain string fields.
WITH maps AS (
  SELECT ord, map_from_entries(list((key_name, {'kind': kind, 'items': items}))) AS page
  FROM ({{page_entries}})
  GROUP BY ord
)
SELECT ord, page,
  CASE
    WHEN try(json_type(page_json)) IS DISTINCT FROM 'OBJECT' THEN 'broken'
    WHEN page['Director'] IS NULL AND page['Directed by'] IS NULL THEN 'no_director'
    WHEN page['imdb_link'] IS NULL THEN 'no_link'
    WHEN page['No. of episodes'] IS NOT NULL THEN 'series'
    ELSE 'film'
  END AS verdict,
  CASE WHEN page['url'].kind = 'VARCHAR' THEN page['url'].items[1] END AS url,
  CASE WHEN page['title'].kind = 'VARCHAR' THEN page['title'].items[1] END AS title,
  CASE WHEN page['imdb_link'].kind = 'VARCHAR' THEN page['imdb_link'].items[1] END AS imdb_link,
  nullif(regexp_extract(imdb_link, 'tt\d{7}'), '') AS imdb_id
FROM wiki_records LEFT JOIN maps USING (ord)
