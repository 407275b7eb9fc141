SELECT id_ordem_servico,
       any_value(valor_total ORDER BY data_atualizacao DESC NULLS LAST, update_id DESC) AS valor_total
FROM order_updates
GROUP BY ALL
