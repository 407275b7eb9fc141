SELECT status, count(*) AS quantidade FROM filter_active GROUP BY ALL
