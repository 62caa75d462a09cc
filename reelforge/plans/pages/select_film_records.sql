SELECT ord, verdict, url FROM ({{page_records}})
