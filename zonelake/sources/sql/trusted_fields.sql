-- Their non-blank lines split into fields, which are null if misquoted, beside the header.
WITH lines AS (
    SELECT *, regexp_replace(content, if(line_no = min(line_no) OVER delivery, '^\x{FEFF}|\r$', '\r$'),
                             '', 'g') AS text
    FROM trusted_lines JOIN trusted_files USING (object_key, delivered_at)
    WINDOW delivery AS (PARTITION BY object_key, delivered_at)
), split AS (
    SELECT *,
           CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') THEN
               [if(token LIKE '"%', replace(token[2:-2], '""', '"'), token)
                FOR token IN regexp_extract_all(text || ',', '("([^"]|"")*"|[^,]*),', 1)] END AS fields
    FROM lines
    WHERE strip(text) <> ''
)
SELECT *, row_number() OVER delivery = 1 AS is_header, first_value(fields) OVER delivery AS names
FROM split
WINDOW delivery AS (PARTITION BY object_key, delivered_at ORDER BY line_no)
