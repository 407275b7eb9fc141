WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(data_atualizacao)), max(data_atualizacao), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM order_updates
), standing AS (
    FROM months JOIN order_updates ON data_atualizacao < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY month_start, id_ordem_servico ORDER BY data_atualizacao DESC, update_id DESC) = 1
)
SELECT month_start, status, count(*) AS quantidade FROM standing WHERE ativo = 1 GROUP BY ALL
