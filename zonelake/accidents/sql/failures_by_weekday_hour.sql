SELECT (slot // 24 + 1)::INTEGER AS weekday_no, (slot % 24)::INTEGER AS hour_no,
       count(record_id) AS accidents, count(*) FILTER (mechanical) AS failures,
       failures / nullif(sum(failures) OVER (), 0) AS week_share
FROM range(168) week(slot)
LEFT JOIN accident_facts ON estado = 'SP' AND slot = (isodow(accident_date) - 1) * 24 + hour(clock)
GROUP BY slot
