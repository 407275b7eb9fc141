WITH city_holidays AS (
    SELECT holiday_date, upper(tidy(estado)) AS city_state, upper(tidy(nome)) AS city_name
    FROM holiday_facts JOIN municipalities ON upper(code) = upper(tidy(codigo_municipio))
    WHERE category = 'MUNICIPAL'
)
SELECT record_id, accident_date,
       EXISTS (FROM holiday_facts WHERE holiday_date = accident_date AND category = 'NACIONAL')
           AS national_holiday,
       EXISTS (FROM holiday_facts WHERE holiday_date = accident_date AND category = 'ESTADUAL'
               AND holiday_state = estado) AS state_holiday,
       EXISTS (FROM city_holidays WHERE holiday_date = accident_date AND city_state = estado
               AND city_name = cidade) AS city_holiday
FROM accident_facts
