-- A token is one cell with the comma or line break that ends it.
WITH files AS (
  SELECT file_no, regexp_replace(file_text, '^\x{FEFF}', '') || chr(13) || chr(10) AS text,
    regexp_extract_all(text, '("([^"]|"")*"([^",\n][^,\n]*)?|[^",\n][^,\n]*)?[,\n]') AS tokens
  FROM metadata_files
), tokens AS (
  SELECT file_no, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token
  FROM files
  WHERE array_to_string(tokens, '') = text
), cells AS (
  SELECT file_no, place, regexp_replace(token, '(,|\r?\n)$', '') AS written,
    count(*) FILTER (ends_with(token, chr(10))) OVER (
      PARTITION BY file_no ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS line,
    regexp_extract(written, '(?s)^(?:"((?:[^"]|"")*)")?(.*)', ['quoted', 'rest']) AS parts
  FROM tokens
)
SELECT file_no, row_number() OVER (PARTITION BY file_no ORDER BY line) - 2 AS position,
  list(replace(coalesce(parts.quoted, ''), '""', '"') || parts.rest ORDER BY place) AS cells
FROM cells
GROUP BY file_no, line
HAVING list(written) <> ['']
