SELECT fk_produto AS id_produto, sum(quantidade)::BIGINT AS total_vendido
FROM itens_produtos
WHERE fk_produto IS NOT NULL
GROUP BY ALL
