SELECT 'item_without_product' AS finding, id_item AS row_id
FROM itens_produtos ANTI JOIN produtos ON id_produto = fk_produto
UNION ALL
SELECT 'item_without_order', id_item
FROM itens_produtos ANTI JOIN ordem_de_servicos ON id_ordem_servico = fk_ordem_servico
UNION ALL
SELECT 'product_never_sold', id_produto
FROM produtos ANTI JOIN itens_produtos ON id_produto = fk_produto
UNION ALL
SELECT 'order_without_items', id_ordem_servico
FROM ordem_de_servicos ANTI JOIN itens_produtos ON id_ordem_servico = fk_ordem_servico
