SELECT sum(valor_total)::DOUBLE / count(valor_total) AS ticket_medio FROM filter_active_finished
