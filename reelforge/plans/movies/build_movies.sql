SELECT * EXCLUDE (video, page_ord, metadata_ord) FROM ({{merged_movies}})
