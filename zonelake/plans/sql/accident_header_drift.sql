WITH expected AS (
    SELECT list(upper(column_name)) AS known FROM (DESCRIBE accident_records) WHERE column_type = 'VARCHAR'
), names AS (
    SELECT *, unnest(list_distinct(header || known)) AS column_name
    FROM (SELECT *, (FROM expected) AS known FROM raw_headers WHERE header IS NOT NULL)
)
SELECT object_key, delivered_at, column_name,
       CASE WHEN NOT list_contains(header, column_name) THEN 'missing'
            WHEN NOT list_contains(known, column_name) THEN 'unexpected'
            WHEN len([name FOR name IN header IF name = column_name]) > 1 THEN 'repeated' END AS finding
FROM names
WHERE finding IS NOT NULL
