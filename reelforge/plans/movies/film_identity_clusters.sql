WITH RECURSIVE members AS (
  SELECT {'source': 'page', 'ord': ord} AS member, [imdb_id, 'url ' || url] AS keys
  FROM ({{page_records}})
  WHERE verdict = 'film'
  UNION ALL
  SELECT {'source': 'metadata', 'ord': ord},
    [if(regexp_full_match(imdb_id, 'tt\d{7}'), imdb_id, NULL), 'id ' || id]
  FROM ({{clean_metadata}})
), keyed AS (
  SELECT member, unnest(keys) AS key FROM members
), reach (member, other) AS (
  SELECT member, member FROM members
  UNION
  SELECT reach.member, b.member
  FROM reach JOIN keyed AS a ON a.member = reach.other JOIN keyed AS b ON a.key = b.key
)
SELECT member.source, member.ord, min(other).source AS cluster_source,
  min(other).ord AS cluster_ord, count(*) AS cluster_size
FROM reach
GROUP BY member
