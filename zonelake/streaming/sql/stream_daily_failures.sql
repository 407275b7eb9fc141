SELECT estado, accident_date, count(DISTINCT accident_id) AS accidents,
       count(DISTINCT accident_id) FILTER (mechanical) AS failures
FROM accident_facts
WHERE accident_id IS NOT NULL AND accident_date IS NOT NULL
GROUP BY ALL
