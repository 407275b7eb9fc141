SELECT date_trunc('month', accident_date)::DATE AS month_start, count(*) AS reports,
       count(*) FILTER (delay <= 1) AS by_day_1, count(*) FILTER (delay <= 7) AS by_day_7,
       count(*) FILTER (delay <= 30) AS by_day_30, max(delay)::INTEGER AS longest_delay
FROM (SELECT accident_date, received_at::DATE - accident_date AS delay FROM accident_facts)
WHERE accident_date IS NOT NULL
GROUP BY ALL
