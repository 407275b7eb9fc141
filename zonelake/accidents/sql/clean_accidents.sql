SELECT record_id,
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
FROM (SELECT * RENAME (data_inversa AS DATA, uf AS ESTADO, municipio AS CIDADE) FROM accident_records)
