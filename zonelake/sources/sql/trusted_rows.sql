-- The trusted lines that give a row, with their cells.
SELECT *, [if(list_contains(missing, field), NULL, field) FOR field IN fields] AS cells
FROM (SELECT *, (FROM missing_values) AS missing FROM trusted_fields)
WHERE NOT is_header AND len(fields) <= len(names)
