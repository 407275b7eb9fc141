WITH aged AS (
    SELECT *, epoch_us(max(data_atualizacao) OVER ()) - epoch_us(data_atualizacao) AS idle_micros
    FROM current_orders
)
SELECT id_ordem_servico, status, data_atualizacao, (idle_micros // 86400000000)::INTEGER AS idle_days
FROM aged
WHERE ativo = 1 AND (status IS NULL OR status NOT IN ('FINALIZADO', 'CANCELADO'))
  AND idle_micros > 30 * 86400000000
