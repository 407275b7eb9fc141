WITH failures AS (FROM accident_facts WHERE estado = 'SP' AND mechanical),
series AS (
    SELECT d, (SELECT count(*) FROM failures WHERE accident_date = d) AS x,
           (SELECT count(*) FROM filter_active WHERE data_atualizacao::DATE = d) AS y
    FROM (SELECT unnest(generate_series(min(accident_date), max(accident_date), INTERVAL 1 DAY))::DATE AS d
          FROM failures)
), pairs AS (
    SELECT later.d - earlier.d AS distance, earlier.x, later.y
    FROM series earlier JOIN series later ON later.d BETWEEN earlier.d AND earlier.d + 14
)
SELECT distance::INTEGER AS lag_days, count(x) AS day_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM range(15) lags(distance) LEFT JOIN pairs USING (distance)
GROUP BY distance
