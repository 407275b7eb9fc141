SELECT 'monthly_revenue' AS panel, strftime(time, '%Y-%m') AS label, faturamento::DOUBLE AS value
FROM monthly_revenue
UNION ALL SELECT 'orders_by_status', status, quantidade FROM orders_by_status
UNION ALL SELECT 'top_orders', id_ordem_servico::VARCHAR, valor_total FROM top_orders
UNION ALL SELECT 'average_ticket', NULL, ticket_medio FROM average_ticket
UNION ALL SELECT 'top_products', produto, total_vendido FROM top_products
