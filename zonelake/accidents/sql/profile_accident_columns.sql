WITH cells AS (
    SELECT column_name, raw, strip(raw) AS value
    FROM (SELECT * EXCLUDE (record_id, received_at) FROM accident_records)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
), commonest AS (
    SELECT column_name, value AS top_value, count(*) AS top_count
    FROM cells
    WHERE value <> ''
    GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1
)
SELECT column_name, count(cells.column_name) - count(raw) AS null_count,
       count(*) FILTER (value = '') AS blank_count,
       count(*) FILTER (value <> '' AND value <> raw) AS padded_count,
       max(length(raw))::INTEGER AS max_length, count(DISTINCT nullif(value, '')) AS distinct_count,
       min(top_value) AS top_value, coalesce(min(top_count), 0) AS top_count
FROM (DESCRIBE accident_records)
LEFT JOIN cells USING (column_name)
LEFT JOIN commonest USING (column_name)
WHERE column_type = 'VARCHAR'
GROUP BY column_name
