-- Every state on every day from the first to the last dated accident, with its count.
WITH dated AS (FROM accident_facts WHERE estado IS NOT NULL AND accident_date IS NOT NULL),
days AS (
    SELECT estado, unnest((SELECT generate_series(min(accident_date), max(accident_date), INTERVAL 1 DAY)
                           FROM dated))::DATE AS accident_date
    FROM (SELECT DISTINCT estado FROM dated)
)
SELECT estado, accident_date, count(record_id) AS accidents
FROM days LEFT JOIN dated USING (estado, accident_date)
GROUP BY ALL
