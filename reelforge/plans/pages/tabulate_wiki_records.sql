SELECT ord, key_name, items FROM ({{page_entries}}) WHERE items IS NOT NULL
