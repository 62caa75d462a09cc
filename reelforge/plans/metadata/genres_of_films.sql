SELECT id AS movie_id, name AS genre, position
FROM ({{unpack_metadata_lists}})
WHERE field = 'genres'
