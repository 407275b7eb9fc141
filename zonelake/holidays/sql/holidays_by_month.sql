SELECT month(as_date(data_feriado))::INTEGER AS MES, count(*) AS Quantidade_Feriados
FROM holiday_records
GROUP BY ALL
ORDER BY 1 NULLS LAST
