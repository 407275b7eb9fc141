SELECT as_date(h.DATA) AS DATA, DIA, TIPO, DESCRICAO, ESTADO,
       as_code(CODIGO_MUNICIPIO) AS CODIGO_MUNICIPIO, month(as_date(h.DATA))::INTEGER AS MES
FROM trusted_holidays h
WHERE is_latest AND passes AND dataset = 'holidays'
