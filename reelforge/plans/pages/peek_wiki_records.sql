WITH numbered AS (
  SELECT row_number() OVER (ORDER BY ord) - 1 AS position, ord, page_json FROM wiki_records
)
SELECT 'head' AS section, * FROM numbered WHERE position < 5
UNION ALL SELECT 'tail', * FROM numbered WHERE position >= (SELECT count(*) FROM numbered) - 5
UNION ALL SELECT 'slice', * FROM numbered WHERE position BETWEEN 3600 AND 3604
