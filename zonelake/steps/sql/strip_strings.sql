SELECT RECORD_ID,
       tidy(ID) AS ID,
       tidy(DATA) AS DATA,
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
       tidy(PESSOAS) AS PESSOAS,
       tidy(MORTOS) AS MORTOS,
       tidy(ILESOS) AS ILESOS,
       tidy(FERIDOS) AS FERIDOS,
       tidy(VEICULOS) AS VEICULOS,
       tidy(REGIONAL) AS REGIONAL,
       RECEIVED_AT
FROM drop_columns
