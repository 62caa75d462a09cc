SELECT ord, url, page['Arabic'].items AS titles FROM ({{page_records}}) WHERE titles IS NOT NULL
