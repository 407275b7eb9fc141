WITH history AS (
    SELECT 'raw' AS source, ID, DATA, ESTADO, CAUSA_ACIDENTE, MORTOS FROM ingest_accident_files
    UNION ALL
    SELECT 'archive', ID, DATA, ESTADO, CAUSA_ACIDENTE, MORTOS FROM clean_accidents
    UNION ALL
    SELECT 'trusted', ID, DATA, tidy(ESTADO), CAUSA_ACIDENTE, MORTOS FROM typed_accidents WHERE is_latest
)
SELECT source, year(DATA)::INTEGER AS ano, upper(ESTADO) AS ESTADO, count(*) AS row_count,
       count(DISTINCT ID) AS distinct_ids,
       count(*) FILTER (CAUSA_ACIDENTE ILIKE '%falhas mec%') AS failures,
       coalesce(sum(MORTOS), 0)::BIGINT AS dead
FROM history
GROUP BY 1, 2, 3
