WITH series AS (
    SELECT time, coalesce(faturamento, 0) AS faturamento
    FROM (SELECT unnest(generate_series(min(time), max(time), INTERVAL 1 MONTH)) AS time FROM monthly_revenue)
    LEFT JOIN monthly_revenue USING (time)
)
SELECT *, sum(faturamento) OVER (PARTITION BY year(time) ORDER BY time) AS year_to_date,
       faturamento::DOUBLE / nullif(lag(faturamento, 1) OVER (ORDER BY time), 0) AS month_ratio,
       faturamento::DOUBLE / nullif(lag(faturamento, 12) OVER (ORDER BY time), 0) AS year_ratio
FROM series
