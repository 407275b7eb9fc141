SELECT DATA, DIA, TIPO, DESCRICAO, ESTADO, nullif(as_code(CODIGO_MUNICIPIO), '') AS CODIGO_MUNICIPIO
FROM trusted_holidays
WHERE is_latest
  AND regexp_matches(lower(object_key), 'feriado_(nacional|estadual|facultativo|municipal)')
