WITH offsets AS (
    SELECT estado, (
        SELECT accident_date - holiday_date FROM holiday_facts
        WHERE category = 'NACIONAL' OR category = 'ESTADUAL' AND holiday_state = estado
        ORDER BY abs(accident_date - holiday_date), holiday_date LIMIT 1)::INTEGER AS offset_days
    FROM accident_facts
    WHERE mechanical AND estado IS NOT NULL AND accident_date IS NOT NULL
)
SELECT estado, offset_days, count(*) AS failures FROM offsets GROUP BY ALL
