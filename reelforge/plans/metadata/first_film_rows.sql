FROM ({{clean_metadata}}) WHERE id IS NOT NULL QUALIFY ord = min(ord) OVER (PARTITION BY id)
