-- The dated holiday rows as the analyses read them.
SELECT source_key, as_date(data_feriado) AS holiday_date, upper(tidy(tipo)) AS category,
       upper(tidy(estado)) AS holiday_state, as_code(stripped_code) AS code
FROM (SELECT *, tidy(codigo_municipio) AS stripped_code FROM holiday_records)
WHERE holiday_date IS NOT NULL
