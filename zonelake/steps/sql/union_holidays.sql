SELECT DATA, DIA, TIPO, DESCRICAO, ESTADO, as_code(CODIGO_MUNICIPIO) AS CODIGO_MUNICIPIO
FROM clean_holidays
