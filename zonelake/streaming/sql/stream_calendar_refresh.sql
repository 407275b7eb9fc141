SELECT DATA, DIA, TIPO, DESCRICAO, ESTADO, as_code(CODIGO_MUNICIPIO) AS CODIGO_MUNICIPIO
FROM ingest_holiday_files
WHERE regexp_matches(lower(file_name), 'feriado_(nacional|estadual|facultativo|municipal)')
