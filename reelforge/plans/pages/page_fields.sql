-- Every page's fields, each from the strongest key present. Free text is joined but not parsed.
SELECT ord, verdict, url, title, imdb_link, imdb_id,
  coalesce(page['Written by'], page['Story by'], page['Screenplay by'], page['Screen story by'],
    page['Adaptation by'], page['Writer(s)']).items AS writers,
  coalesce(page['Released'], page['Release Date'], page['Original release'],
    page['Release date']).items AS release_text,
  coalesce(page['Theme music composer'], page['Music by'], page['Composer(s)']).items AS composers,
  coalesce(page['Producer'], page['Produced by'], page['Producer(s)']).items AS producers,
  coalesce(page['Productioncompany '], page['Productioncompanies '],
    page['Production company(s)']).items AS production_companies,
  coalesce(page['Country of origin'], page['Country']).items AS country,
  coalesce(page['Directed by'], page['Director']).items AS director,
  coalesce(page['Distributed by'], page['Distributor']).items AS distributor,
  coalesce(page['Edited by'], page['Editor(s)']).items AS editors,
  coalesce(page['Length'], page['Running time']).items AS running_time_text,
  page['Starring'].items AS starring,
  page['Cinematography'].items AS cinematography,
  page['Language'].items AS language,
  page['Based on'].items AS based_on,
  {
    'box_office': array_to_string(page['Box office'].items, ' '),
    'budget': array_to_string(page['Budget'].items, ' '),
    'release_date': array_to_string(release_text, ' '),
    'running_time': array_to_string(running_time_text, ' ')
  } AS texts
FROM ({{page_records}})
