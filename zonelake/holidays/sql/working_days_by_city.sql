WITH days AS (
    SELECT ano, unnest(generate_series(make_date(ano, 1, 1), make_date(ano, 12, 31), INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM (SELECT DISTINCT year(holiday_date)::INTEGER AS ano FROM holiday_facts)
), city_days AS (
    SELECT codigo_municipio, upper(tidy(codigo_municipio)) AS city_code, upper(tidy(estado)) AS city_state,
           unnest((SELECT list(days) FROM days), recursive := true)
    FROM municipalities
), marked AS (
    SELECT *, EXISTS (
        FROM holiday_facts WHERE holiday_date = calendar_date AND (
            category = 'NACIONAL' OR category = 'ESTADUAL' AND holiday_state = city_state
            OR category = 'MUNICIPAL' AND upper(code) = city_code)) AS is_holiday
    FROM city_days
)
SELECT codigo_municipio, ano, count(*) FILTER (is_holiday)::INTEGER AS holidays,
       count(*) FILTER (NOT is_holiday AND isodow(calendar_date) <= 5)::INTEGER AS working_days
FROM marked
GROUP BY ALL
