WITH counted AS (
    SELECT object_key, delivered_at, count(*) AS line_count FROM raw_lines GROUP BY ALL
)
SELECT object_key, delivered_at,
       CASE WHEN object_key NOT LIKE 'analise/%' THEN 'outside_zone'
            WHEN object_key NOT ILIKE '%.csv' THEN 'not_csv'
            WHEN file_name IS NULL THEN 'unknown'
            WHEN (delivered_at, object_key) < max((delivered_at, object_key))
                OVER (PARTITION BY file_name) THEN 'superseded'
            ELSE 'current' END AS decision,
       CASE WHEN file_name IS NULL THEN NULL
            WHEN object_key ILIKE '%datatran%' THEN 'datatran'
            WHEN object_key ILIKE '%nacional%' THEN 'nacional'
            WHEN object_key ILIKE '%estadual%' THEN 'estadual' ELSE 'feriado' END AS dataset,
       file_name, line_count
FROM counted LEFT JOIN raw_files USING (object_key, delivered_at)
