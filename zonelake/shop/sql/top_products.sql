SELECT produto, total_vendido FROM top_k ORDER BY total_vendido DESC NULLS LAST, id_produto
