SELECT id_ordem_servico, valor_total, status, ativo, data_atualizacao,
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN id_ordem_servico IN (SELECT id_ordem_servico FROM ordem_de_servicos) THEN 'updated'
            ELSE 'inserted' END AS action
FROM (FROM ordem_de_servicos UNION ALL BY NAME FROM order_updates)
QUALIFY row_number() OVER (
    PARTITION BY id_ordem_servico ORDER BY data_atualizacao DESC NULLS LAST, update_id DESC NULLS LAST) = 1
