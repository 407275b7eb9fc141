WITH loads AS (
    SELECT dataset, file_name, f.delivered_at, row_count, (f.delivered_at, object_key) AS version,
           f.delivered_at < TIMESTAMP '2025-01-01' AS is_early
    FROM raw_files f JOIN raw_to_trusted r ON in_key = object_key AND r.delivered_at = f.delivered_at
)
SELECT dataset, file_name,
       CASE WHEN bool_and(is_early) THEN 'kept' WHEN bool_or(is_early) THEN 'replaced'
            ELSE 'added' END AS action,
       max(delivered_at) AS delivered_at,
       arg_max(row_count, version) FILTER (is_early) AS rows_before,
       arg_max(row_count, version) AS rows_after
FROM loads
GROUP BY dataset, file_name
