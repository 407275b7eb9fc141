SELECT date_trunc('month', data_atualizacao)::TIMESTAMP AS time, count(*) AS order_count,
       sum(valor_total)::DECIMAL(28, 2) AS faturamento
FROM current_orders
WHERE ativo = 1
GROUP BY ALL
