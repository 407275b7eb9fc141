WITH sold AS (
    SELECT id_produto, coalesce(sum(quantidade), 0)::BIGINT AS units
    FROM produtos LEFT JOIN itens_produtos ON id_produto = fk_produto AND quantidade > 0
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best AS place, sum(units) OVER best AS so_far, sum(units) OVER () AS total
    FROM sold
    WINDOW best AS (ORDER BY units DESC, id_produto)
)
SELECT id_produto, units, place, so_far / nullif(total, 0) AS cumulative_share,
       CASE WHEN units = 0 THEN 'unsold' WHEN (so_far - units) * 100 < total * 80 THEN 'A'
            WHEN (so_far - units) * 100 < total * 95 THEN 'B' ELSE 'C' END AS stock_class
FROM ranked
