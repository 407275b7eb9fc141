-- The rows of all trusted accident deliveries as text, and whether the client gets them.
SELECT *, upper(strip(ESTADO)) = 'SP' AND CAUSA_ACIDENTE ILIKE '%falhas mec%' AS passes
FROM (
    SELECT object_key, delivered_at, line_no, is_latest,
           cells[list_position(names, 'ID')] AS ID,
           cells[list_position(names, 'DATA')] AS DATA,
           cells[list_position(names, 'DIA_SEMANA')] AS DIA_SEMANA,
           cells[list_position(names, 'HORARIO')] AS HORARIO,
           cells[list_position(names, 'ESTADO')] AS ESTADO,
           cells[coalesce(list_position(names, 'CIDADE'), list_position(names, 'MUNICIPIO'))] AS CIDADE,
           cells[list_position(names, 'CAUSA_ACIDENTE')] AS CAUSA_ACIDENTE,
           cells[list_position(names, 'TIPO_ACIDENTE')] AS TIPO_ACIDENTE,
           cells[list_position(names, 'CLASSIFICACAO_ACIDENTE')] AS CLASSIFICACAO_ACIDENTE,
           cells[list_position(names, 'FASE_DIA')] AS FASE_DIA,
           cells[list_position(names, 'SENTIDO_VIA')] AS SENTIDO_VIA,
           cells[list_position(names, 'CONDICAO_METEREOLOGICA')] AS CONDICAO_METEREOLOGICA,
           cells[list_position(names, 'TIPO_PISTA')] AS TIPO_PISTA,
           cells[list_position(names, 'TRACADO_VIA')] AS TRACADO_VIA,
           cells[list_position(names, 'PESSOAS')] AS PESSOAS,
           cells[list_position(names, 'MORTOS')] AS MORTOS,
           cells[list_position(names, 'ILESOS')] AS ILESOS,
           cells[list_position(names, 'FERIDOS')] AS FERIDOS,
           cells[list_position(names, 'VEICULOS')] AS VEICULOS,
           cells[list_position(names, 'REGIONAL')] AS REGIONAL,
           cells[list_position(names, 'MES')] AS MES
    FROM trusted_rows
    WHERE dataset = 'accidents'
)
