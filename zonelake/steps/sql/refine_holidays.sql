SELECT as_date(h.DATA) AS DATA, DIA, TIPO, DESCRICAO, ESTADO,
       as_code(CODIGO_MUNICIPIO) AS CODIGO_MUNICIPIO, month(as_date(h.DATA))::INTEGER AS MES
FROM clean_holidays h
WHERE source_key ILIKE '%nacional%' OR upper(strip(ESTADO)) = 'SP'
