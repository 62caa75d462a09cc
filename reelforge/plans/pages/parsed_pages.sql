-- Every page with all its typed columns.
FROM ({{page_fields}})
JOIN ({{parse_box_office}}) USING (ord)
JOIN ({{parse_budget}}) USING (ord)
JOIN ({{parse_release_date}}) USING (ord)
JOIN ({{parse_running_time}}) USING (ord)
