SELECT object_key, delivered_at, line_no,
       cells[list_position(header, 'ID')] AS ID,
       cells[list_position(header, 'DATA_INVERSA')] AS DATA_INVERSA,
       cells[list_position(header, 'DIA_SEMANA')] AS DIA_SEMANA,
       cells[list_position(header, 'HORARIO')] AS HORARIO,
       cells[list_position(header, 'UF')] AS UF,
       cells[list_position(header, 'BR')] AS BR,
       cells[list_position(header, 'KM')] AS KM,
       cells[list_position(header, 'MUNICIPIO')] AS MUNICIPIO,
       cells[list_position(header, 'CAUSA_ACIDENTE')] AS CAUSA_ACIDENTE,
       cells[list_position(header, 'TIPO_ACIDENTE')] AS TIPO_ACIDENTE,
       cells[list_position(header, 'CLASSIFICACAO_ACIDENTE')] AS CLASSIFICACAO_ACIDENTE,
       cells[list_position(header, 'FASE_DIA')] AS FASE_DIA,
       cells[list_position(header, 'SENTIDO_VIA')] AS SENTIDO_VIA,
       cells[list_position(header, 'CONDICAO_METEREOLOGICA')] AS CONDICAO_METEREOLOGICA,
       cells[list_position(header, 'TIPO_PISTA')] AS TIPO_PISTA,
       cells[list_position(header, 'TRACADO_VIA')] AS TRACADO_VIA,
       cells[list_position(header, 'USO_SOLO')] AS USO_SOLO,
       cells[list_position(header, 'PESSOAS')] AS PESSOAS,
       cells[list_position(header, 'MORTOS')] AS MORTOS,
       cells[list_position(header, 'FERIDOS_LEVES')] AS FERIDOS_LEVES,
       cells[list_position(header, 'FERIDOS_GRAVES')] AS FERIDOS_GRAVES,
       cells[list_position(header, 'ILESOS')] AS ILESOS,
       cells[list_position(header, 'IGNORADOS')] AS IGNORADOS,
       cells[list_position(header, 'FERIDOS')] AS FERIDOS,
       cells[list_position(header, 'VEICULOS')] AS VEICULOS,
       cells[list_position(header, 'LATITUDE')] AS LATITUDE,
       cells[list_position(header, 'LONGITUDE')] AS LONGITUDE,
       cells[list_position(header, 'REGIONAL')] AS REGIONAL,
       cells[list_position(header, 'DELEGACIA')] AS DELEGACIA,
       cells[list_position(header, 'UOP')] AS UOP
FROM raw_rows
WHERE dataset = 'accidents' AND is_usable
