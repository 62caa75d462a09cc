SELECT movies.*, coalesce(COLUMNS('^rating_\d_\d$'), 0)
FROM ({{build_movies}}) AS movies LEFT JOIN ({{rating_histogram}}) ON kaggle_id = movie_id
