-- The newest version of each order in the feed.
FROM order_updates
QUALIFY row_number() OVER (
    PARTITION BY id_ordem_servico ORDER BY data_atualizacao DESC NULLS LAST, update_id DESC) = 1
