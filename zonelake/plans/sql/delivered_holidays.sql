-- The cleaned rows of all raw holiday deliveries.
SELECT object_key, delivered_at, is_latest, file_name,
       cells[1] AS DATA, short_name(cells[2]) AS DIA, cells[3] AS TIPO, cells[4] AS DESCRICAO,
       if(object_key ILIKE '%nacional%', NULL, cells[5]) AS ESTADO,
       if(object_key ILIKE '%nacional%' OR object_key ILIKE '%estadual%', NULL, cells[6])
           AS CODIGO_MUNICIPIO
FROM raw_rows
WHERE dataset = 'holidays' AND is_usable
