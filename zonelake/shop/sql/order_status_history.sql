WITH marked AS (
    SELECT *, row_number() OVER in_order = 1 OR status IS DISTINCT FROM lag(status) OVER in_order AS opens
    FROM (SELECT DISTINCT * FROM order_updates WHERE data_atualizacao IS NOT NULL)
    WINDOW in_order AS (PARTITION BY id_ordem_servico ORDER BY data_atualizacao, update_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY id_ordem_servico ORDER BY data_atualizacao, update_id)::INTEGER AS period_no
    FROM marked
)
SELECT id_ordem_servico, period_no, status, min(data_atualizacao) AS valid_from,
       lead(valid_from) OVER (PARTITION BY id_ordem_servico ORDER BY period_no) AS valid_to,
       count(*) AS update_count
FROM numbered
GROUP BY id_ordem_servico, period_no, status
