WITH days AS (
    SELECT estado, unnest((SELECT generate_series(min(holiday_date) - 7, max(holiday_date) + 7, INTERVAL 1 DAY)
                           FROM holiday_facts))::DATE AS accident_date
    FROM (SELECT DISTINCT upper(tidy(estado)) AS estado FROM municipalities)
    WHERE estado IS NOT NULL
), days_off AS (
    SELECT *, accident_date - row_number() OVER (PARTITION BY estado ORDER BY accident_date)::INTEGER AS run
    FROM days
    WHERE isodow(accident_date) > 5 OR EXISTS (
        FROM holiday_facts WHERE holiday_date = accident_date
        AND (category = 'NACIONAL' OR category = 'ESTADUAL' AND holiday_state = estado))
)
SELECT estado, min(accident_date) AS start_date, max(accident_date) AS end_date,
       count(DISTINCT accident_date)::INTEGER AS day_count, count(record_id) AS accidents,
       count(*) FILTER (mechanical) AS failures
FROM days_off LEFT JOIN accident_facts USING (estado, accident_date)
GROUP BY estado, run
HAVING day_count >= 3
