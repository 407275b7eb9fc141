SELECT source_key, data_feriado AS DATA, dia AS DIA, tipo AS TIPO, descricao AS DESCRICAO,
       if(source_key ILIKE '%nacional%', NULL, estado) AS ESTADO,
       if(source_key ILIKE '%nacional%' OR source_key ILIKE '%estadual%', NULL, codigo_municipio)
           AS CODIGO_MUNICIPIO
FROM holiday_records
