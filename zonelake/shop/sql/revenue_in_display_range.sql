FROM monthly_revenue
WHERE time BETWEEN TIMESTAMP '2025-08-30 12:00:00' AND TIMESTAMP '2026-08-30 11:59:59.999'
ORDER BY time
