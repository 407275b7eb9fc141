WITH totals AS (
    SELECT date_trunc('month', data_atualizacao)::TIMESTAMP AS time, id_produto, nome AS produto,
           sum(quantidade)::BIGINT AS total_vendido
    FROM itens_produtos
    JOIN produtos ON id_produto = fk_produto
    JOIN filter_active ON id_ordem_servico = fk_ordem_servico
    WHERE quantidade IS NOT NULL AND data_atualizacao IS NOT NULL
    GROUP BY ALL
)
SELECT time, row_number() OVER (PARTITION BY time ORDER BY total_vendido DESC, id_produto)::INTEGER AS place,
       id_produto, produto, total_vendido
FROM totals
QUALIFY place <= 5
