SELECT max(month_start) AS time, arg_max(mean_value, month_start) AS ticket_medio
FROM (
    SELECT date_trunc('month', data_atualizacao)::TIMESTAMP AS month_start,
           sum(valor_total)::DOUBLE / count(*) AS mean_value
    FROM filter_active_finished
    WHERE valor_total IS NOT NULL AND data_atualizacao IS NOT NULL
    GROUP BY ALL
)
