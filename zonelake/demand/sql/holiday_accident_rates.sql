WITH marked AS (
    SELECT *, EXISTS (
        FROM holiday_facts WHERE holiday_date = accident_date
        AND (category = 'NACIONAL' OR category = 'ESTADUAL' AND holiday_state = estado)) AS is_holiday
    FROM state_days
)
SELECT estado, count(*) FILTER (is_holiday) AS holiday_days, count(*) FILTER (NOT is_holiday) AS other_days,
       sum(if(is_holiday, accidents, 0))::BIGINT AS holiday_accidents,
       sum(if(is_holiday, 0, accidents))::BIGINT AS other_accidents,
       avg(accidents) FILTER (is_holiday) / nullif(avg(accidents) FILTER (NOT is_holiday), 0) AS rate_ratio
FROM marked
GROUP BY estado
