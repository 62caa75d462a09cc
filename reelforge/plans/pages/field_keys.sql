-- The keys of each field, strongest first.
FROM (VALUES
  ('writers',
    ['Written by', 'Story by', 'Screenplay by', 'Screen story by', 'Adaptation by', 'Writer(s)']),
  ('release_date', ['Released', 'Release Date', 'Original release', 'Release date']),
  ('composers', ['Theme music composer', 'Music by', 'Composer(s)']),
  ('producers', ['Producer', 'Produced by', 'Producer(s)']),
  ('production_companies', ['Productioncompany ', 'Productioncompanies ', 'Production company(s)']),
  ('country', ['Country of origin', 'Country']),
  ('director', ['Directed by', 'Director']),
  ('distributor', ['Distributed by', 'Distributor']),
  ('editors', ['Edited by', 'Editor(s)']),
  ('running_time', ['Length', 'Running time']),
  ('url', ['url']),
  ('title', ['title']),
  ('imdb_link', ['imdb_link']),
  ('box_office', ['Box office']),
  ('budget', ['Budget']),
  ('starring', ['Starring']),
  ('cinematography', ['Cinematography']),
  ('language', ['Language']),
  ('based_on', ['Based on'])
) AS fields (field, keys)
