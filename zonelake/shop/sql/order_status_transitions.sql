WITH moves AS (
    SELECT id_ordem_servico, status AS from_status,
           lead(status) OVER (PARTITION BY id_ordem_servico ORDER BY period_no) AS to_status,
           epoch(valid_to - valid_from) / 3600 AS hours
    FROM order_status_history
)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT id_ordem_servico) AS order_count,
       avg(hours) AS mean_hours, median(hours) AS median_hours
FROM moves
WHERE hours IS NOT NULL
GROUP BY ALL
