WITH lines AS (
    SELECT object_key, delivered_at, true AS is_usable,
           upper(ESTADO) = 'SP' AND CAUSA_ACIDENTE ILIKE '%falhas mec%' AS passes
    FROM delivered_accidents
    UNION ALL
    SELECT object_key, delivered_at, true, object_key ILIKE '%nacional%' OR upper(strip(ESTADO)) = 'SP'
    FROM delivered_holidays
    UNION ALL
    SELECT object_key, delivered_at, false, false FROM raw_rows WHERE NOT is_usable
)
SELECT dataset, file_name, count(*) FILTER (NOT is_usable) AS skipped_lines,
       count(*) FILTER (is_usable) AS trusted_rows, count(*) FILTER (passes) AS client_rows
FROM raw_files LEFT JOIN lines USING (object_key, delivered_at)
WHERE is_latest
GROUP BY ALL
