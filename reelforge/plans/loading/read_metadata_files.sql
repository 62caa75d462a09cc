WITH named AS (
  SELECT file_no, position,
    list_transform(places, lambda place: CASE
      WHEN cells[place] NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan')
      THEN cells[place]
    END) AS cell
  FROM ({{metadata_file_records}}) JOIN ({{metadata_headers}}) USING (file_no)
  WHERE position >= 0
)
SELECT file_no, position, cell[1] AS adult, cell[2] AS id, cell[3] AS imdb_id, cell[4] AS title,
  cell[5] AS budget, cell[6] AS revenue, cell[7] AS runtime, cell[8] AS release_date,
  cell[9] AS video, cell[10] AS popularity, cell[11] AS vote_average, cell[12] AS vote_count,
  cell[13] AS original_title, cell[14] AS original_language, cell[15] AS tagline,
  cell[16] AS overview, cell[17] AS belongs_to_collection, cell[18] AS genres,
  cell[19] AS spoken_languages, cell[20] AS production_companies, cell[21] AS production_countries
FROM named
