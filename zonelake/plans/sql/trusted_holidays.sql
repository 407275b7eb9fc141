-- The holiday columns of all trusted deliveries, and whether the client would get the row.
SELECT *, nationwide OR upper(strip(ESTADO)) = 'SP' AS passes
FROM (
    SELECT object_key, delivered_at, line_no, is_latest, dataset,
           NOT list_contains(names, 'ESTADO') AS nationwide,
           cells[list_position(names, 'DATA')] AS DATA,
           cells[list_position(names, 'DIA')] AS DIA,
           cells[list_position(names, 'TIPO')] AS TIPO,
           cells[list_position(names, 'DESCRICAO')] AS DESCRICAO,
           cells[list_position(names, 'ESTADO')] AS ESTADO,
           cells[list_position(names, 'CODIGO_MUNICIPIO')] AS CODIGO_MUNICIPIO
    FROM trusted_rows
)
