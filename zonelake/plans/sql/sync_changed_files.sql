WITH passing AS (
    SELECT object_key, delivered_at FROM delivered_accidents
    WHERE upper(ESTADO) = 'SP' AND CAUSA_ACIDENTE ILIKE '%falhas mec%'
    UNION ALL
    SELECT object_key, delivered_at FROM delivered_holidays
    WHERE object_key ILIKE '%nacional%' OR upper(strip(ESTADO)) = 'SP'
), loads AS (
    SELECT *, 2 + sign(year(delivered_at) - 2025) AS own_wave,
           (SELECT count(*) FROM passing p
            WHERE p.object_key = in_key AND p.delivered_at = r.delivered_at) AS client_rows
    FROM raw_to_trusted r
)
SELECT wave::INTEGER AS wave, out_key, in_key, delivered_at,
       CASE WHEN own_wave < wave THEN 'kept'
            WHEN min(own_wave) OVER (PARTITION BY wave, out_key) = wave THEN 'added'
            ELSE 'replaced' END AS action,
       row_count AS trusted_rows, client_rows
FROM (SELECT *, unnest(range(own_wave, 4)) AS wave FROM loads)
QUALIFY row_number() OVER (PARTITION BY wave, out_key ORDER BY delivered_at DESC, in_key DESC) = 1
