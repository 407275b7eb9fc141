SELECT object_key, delivered_at,
       row_number() OVER (PARTITION BY object_key, delivered_at ORDER BY line_no) AS line_no, content
FROM raw_lines
WHERE object_key LIKE 'analise/%' AND object_key ILIKE '%.csv'
