WITH passing AS (
    SELECT object_key, delivered_at, line_no FROM trusted_accidents WHERE passes
    UNION ALL
    SELECT object_key, delivered_at, line_no FROM trusted_holidays WHERE passes AND dataset = 'holidays'
)
SELECT object_key AS in_key, delivered_at,
       if(dataset = 'accidents', 'client/client_datatran_sp_falhas_mecanicas.csv',
          'client/client_feriados_sp.csv') AS out_key,
       count(line_no) AS row_count
FROM trusted_files LEFT JOIN passing USING (object_key, delivered_at)
WHERE dataset IS NOT NULL
GROUP BY ALL
