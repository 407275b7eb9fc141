SELECT id_produto, nome AS produto, total_vendido
FROM grouped_sum JOIN produtos USING (id_produto)
ORDER BY total_vendido DESC NULLS LAST, id_produto
LIMIT 5
