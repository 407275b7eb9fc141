-- The raw lines below the header, with their cells and whether they give a row.
WITH headed AS (
    SELECT *, (FROM missing_values) AS missing,
           if(dataset = 'accidents', coalesce(len(header), 0), 6) AS width
    FROM raw_fields LEFT JOIN raw_headers USING (object_key, delivered_at)
    WHERE NOT is_header
)
SELECT *,
       coalesce(len(fields) <= width, false) AS is_usable,
       [if(list_contains(missing, field), NULL, field) FOR field IN fields] AS cells,
       [CASE name WHEN 'DATA_INVERSA' THEN 'DATA' WHEN 'UF' THEN 'ESTADO'
                  WHEN 'MUNICIPIO' THEN 'CIDADE' ELSE name END FOR name IN header] AS names
FROM headed
