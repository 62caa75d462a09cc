SELECT ord, amount AS budget
FROM wiki_records LEFT JOIN (FROM ({{money_amounts}}) WHERE field = 'budget') USING (ord)
