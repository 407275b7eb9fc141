SELECT id_ordem_servico, valor_total
FROM filter_active
ORDER BY valor_total DESC NULLS LAST, id_ordem_servico
LIMIT 5
