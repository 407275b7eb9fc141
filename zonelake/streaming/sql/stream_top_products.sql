SELECT row_number() OVER (ORDER BY total_vendido DESC NULLS LAST, id_produto)::INTEGER AS place, *
FROM top_k
