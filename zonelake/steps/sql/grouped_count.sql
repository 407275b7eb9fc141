SELECT status, ativo, count(*) AS quantidade FROM ordem_de_servicos GROUP BY ALL
