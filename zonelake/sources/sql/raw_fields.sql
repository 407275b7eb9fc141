-- The non-blank lines of those deliveries split into fields, which are null if misquoted.
WITH tokenized AS (
    SELECT *,
           replace('("([^"]|"")*"|[^";][^;]*|);', ';', delimiter) AS field,
           CASE WHEN regexp_full_match(text || delimiter, '(' || field || ')+')
                THEN regexp_extract_all(text || delimiter, field, 1) END AS tokens
    FROM raw_text JOIN raw_files USING (object_key, delivered_at)
    WHERE strip(text) <> ''
)
SELECT object_key, delivered_at, line_no, content, dataset, file_name, is_latest,
       dataset = 'accidents' AND line_no = head_no AS is_header,
       [if(token LIKE '"%', replace(token[2:-2], '""', '"'), token) FOR token IN tokens] AS fields
FROM tokenized
