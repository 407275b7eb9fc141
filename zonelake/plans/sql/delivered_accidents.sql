-- The cleaned rows of all raw accident deliveries.
WITH named AS (
    SELECT object_key, delivered_at, file_name, is_latest,
           cells[list_position(names, 'ID')] AS ID,
           cells[list_position(names, 'DATA')] AS DATA,
           cells[list_position(names, 'DIA_SEMANA')] AS DIA_SEMANA,
           cells[list_position(names, 'HORARIO')] AS HORARIO,
           cells[list_position(names, 'ESTADO')] AS ESTADO,
           cells[list_position(names, 'CIDADE')] AS CIDADE,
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
           cells[list_position(names, 'REGIONAL')] AS REGIONAL
    FROM raw_rows
    WHERE dataset = 'accidents' AND is_usable
)
SELECT object_key, delivered_at, is_latest, file_name,
       as_bigint(ID) AS ID,
       as_date(DATA) AS DATA,
       tidy(DIA_SEMANA) AS DIA_SEMANA,
       tidy(HORARIO) AS HORARIO,
       tidy(ESTADO) AS ESTADO,
       tidy(CIDADE) AS CIDADE,
       tidy(CAUSA_ACIDENTE) AS CAUSA_ACIDENTE,
       tidy(TIPO_ACIDENTE) AS TIPO_ACIDENTE,
       tidy(CLASSIFICACAO_ACIDENTE) AS CLASSIFICACAO_ACIDENTE,
       tidy(FASE_DIA) AS FASE_DIA,
       tidy(SENTIDO_VIA) AS SENTIDO_VIA,
       tidy(CONDICAO_METEREOLOGICA) AS CONDICAO_METEREOLOGICA,
       tidy(TIPO_PISTA) AS TIPO_PISTA,
       tidy(TRACADO_VIA) AS TRACADO_VIA,
       as_int(PESSOAS) AS PESSOAS,
       as_int(MORTOS) AS MORTOS,
       as_int(ILESOS) AS ILESOS,
       as_int(FERIDOS) AS FERIDOS,
       as_int(VEICULOS) AS VEICULOS,
       tidy(REGIONAL) AS REGIONAL,
       month(as_date(DATA))::INTEGER AS MES
FROM named
