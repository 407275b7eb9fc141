WITH placed AS (
    SELECT estado, br, km, mechanical, count(*) OVER (PARTITION BY estado, br) AS road_accidents
    FROM accident_facts
    WHERE km IS NOT NULL
), starts AS (SELECT DISTINCT estado, br, km AS first_km FROM placed)
SELECT estado, br, first_km::VARCHAR::DOUBLE AS start_km, count(*) AS accidents,
       count(*) FILTER (mechanical) AS failures, road_accidents
FROM starts JOIN placed USING (estado, br)
WHERE km >= first_km AND km < first_km + 10
GROUP BY estado, br, first_km, road_accidents
QUALIFY row_number() OVER (PARTITION BY estado, br ORDER BY count(*) DESC, first_km) = 1
