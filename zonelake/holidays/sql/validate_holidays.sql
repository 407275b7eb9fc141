WITH cities AS (
    SELECT tidy(codigo_municipio) AS city_code, upper(tidy(estado)) AS city_state FROM municipalities
), coded AS (
    SELECT *, as_code(stripped_code) AS code, upper(tidy(estado)) AS holiday_state
    FROM (SELECT *, tidy(codigo_municipio) AS stripped_code FROM holiday_records)
), checked AS (
    SELECT *, EXISTS (FROM cities WHERE city_code = code) AS is_known,
           EXISTS (FROM cities WHERE city_code = code AND city_state = holiday_state) AS state_fits
    FROM coded
)
SELECT source_key, count(*) AS row_count, count(*) FILTER (as_date(data_feriado) IS NULL) AS bad_dates,
       count(*) FILTER (tidy(dia) IS NULL) AS missing_names,
       count(*) FILTER (contains(lower(source_key), lower(tidy(tipo))) IS NOT TRUE) AS wrong_categories,
       count(*) FILTER (code IS NOT NULL AND NOT is_known) AS unknown_codes,
       count(*) FILTER (is_known AND NOT state_fits) AS wrong_states
FROM checked
GROUP BY source_key
