SELECT object_key, delivered_at, line_no, cells[1] AS DATA, cells[2] AS DIA, cells[3] AS TIPO,
       cells[4] AS DESCRICAO, cells[5] AS ESTADO, cells[6] AS CODIGO_MUNICIPIO
FROM raw_rows
WHERE dataset = 'holidays' AND is_usable
