SELECT TIPO, count(*) AS Quantidade_Feriados FROM assign_headers GROUP BY ALL ORDER BY 1 NULLS LAST
