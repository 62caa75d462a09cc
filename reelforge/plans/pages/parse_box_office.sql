SELECT ord, amount AS box_office
FROM wiki_records LEFT JOIN (FROM ({{money_amounts}}) WHERE field = 'box_office') USING (ord)
