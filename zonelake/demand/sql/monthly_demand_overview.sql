WITH events AS (
    SELECT accident_date AS event_date, record_id FROM accident_facts WHERE estado = 'SP' AND mechanical
    UNION ALL BY NAME
    SELECT holiday_date AS event_date, holiday_date FROM holiday_facts
    WHERE category = 'NACIONAL' OR category = 'ESTADUAL' AND holiday_state = 'SP'
    UNION ALL BY NAME
    SELECT data_atualizacao::DATE AS event_date, id_ordem_servico, valor_total FROM filter_active
)
SELECT date_trunc('month', event_date)::DATE AS month_start, count(record_id) AS failures,
       count(DISTINCT holiday_date) AS holidays, count(id_ordem_servico) AS order_count,
       coalesce(sum(valor_total), 0)::DECIMAL(28, 2) AS faturamento
FROM events
WHERE event_date IS NOT NULL
GROUP BY ALL
