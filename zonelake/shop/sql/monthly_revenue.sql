SELECT date_trunc('month', data_atualizacao)::TIMESTAMP AS time,
       sum(valor_total)::DECIMAL(28, 2) AS faturamento
FROM filter_active
GROUP BY ALL
ORDER BY time NULLS FIRST
