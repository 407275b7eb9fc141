SELECT id_ordem_servico, data_atualizacao, date_trunc('month', data_atualizacao)::TIMESTAMP AS time
FROM ordem_de_servicos
