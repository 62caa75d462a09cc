FROM ({{delivered_page_records}})
WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY exported_at DESC, ord DESC) = 1
