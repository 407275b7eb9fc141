SELECT date_trunc('month', data_atualizacao)::TIMESTAMP AS time, id_ordem_servico, valor_total
FROM filter_active
ORDER BY time NULLS FIRST, id_ordem_servico
