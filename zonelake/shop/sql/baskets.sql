-- Each order with each of its products once.
SELECT DISTINCT fk_ordem_servico AS basket, fk_produto AS product
FROM itens_produtos
WHERE fk_ordem_servico IS NOT NULL AND fk_produto IS NOT NULL
