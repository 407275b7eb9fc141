-- The CSV deliveries of the trusted zone.
SELECT object_key, delivered_at,
       CASE WHEN object_key ILIKE '%datatran%' THEN 'accidents'
            WHEN object_key ILIKE '%feriado%' THEN 'holidays' END AS dataset,
       delivered_at = max(delivered_at) OVER (PARTITION BY object_key) AS is_latest
FROM (SELECT DISTINCT object_key, delivered_at FROM trusted_lines)
WHERE object_key LIKE 'trusted/%' AND object_key ILIKE '%.csv'
