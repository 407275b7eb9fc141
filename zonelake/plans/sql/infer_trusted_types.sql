WITH headers AS (
    SELECT object_key, delivered_at, generate_subscripts(names, 1)::INTEGER AS column_no,
           unnest(names) AS column_name
    FROM trusted_fields
    WHERE is_header AND is_latest
), cells AS (
    SELECT object_key, column_no, column_name, line_no, strip(cells[column_no]) AS cell
    FROM headers LEFT JOIN trusted_rows USING (object_key, delivered_at)
)
SELECT object_key, column_no, column_name,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
            ELSE 'text' END AS inferred_type,
       count(cell) AS value_count, count(line_no) - count(cell) AS null_count
FROM cells
GROUP BY object_key, column_no, column_name
