SELECT CASE grouping(estado, ano, mes) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'state'
            ELSE 'total' END AS grain,
       estado, ano, mes, count(*) AS accidents, count(*) FILTER (mechanical) AS failures,
       coalesce(sum(dead), 0)::BIGINT AS dead, coalesce(sum(injured), 0)::BIGINT AS injured
FROM (SELECT *, year(accident_date)::INTEGER AS ano, month(accident_date)::INTEGER AS mes
      FROM accident_facts)
GROUP BY ROLLUP (estado, ano, mes)
HAVING count(*) > 0
