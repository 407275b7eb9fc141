-- The accident and holiday deliveries of the raw zone.
WITH heads AS (
    SELECT object_key, delivered_at,
           if(object_key ILIKE '%datatran%', 'accidents', 'holidays') AS dataset,
           replace(string_split(object_key, '/')[-1], 'raw_', 'trusted_') AS file_name,
           min(line_no) FILTER (strip(text) <> '') AS head_no,
           arg_min(text, line_no) FILTER (strip(text) <> '') AS head
    FROM raw_text
    WHERE object_key LIKE 'analise/%' AND object_key ILIKE '%.csv'
      AND (object_key ILIKE '%datatran%' OR object_key ILIKE '%feriado%')
    GROUP BY ALL
)
SELECT *,
       regexp_replace(head, '"[^"]*"', '', 'g') AS bare_head,
       CASE WHEN dataset = 'accidents' THEN if(head LIKE '%;%', ';', ',')
            ELSE if(bare_head LIKE '%;%' AND bare_head NOT LIKE '%,%', ';', ',') END AS delimiter,
       row_number() OVER (
           PARTITION BY dataset, file_name ORDER BY delivered_at DESC, object_key DESC) = 1 AS is_latest
FROM heads
