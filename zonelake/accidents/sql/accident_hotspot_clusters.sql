WITH RECURSIVE dense AS (
    SELECT floor(latitude * 100)::INTEGER AS lat, floor(longitude * 100)::INTEGER AS lon,
           count(*) AS accidents, count(*) FILTER (mechanical) AS failures
    FROM accident_facts
    WHERE latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
    HAVING count(*) >= 3
), reached AS (
    SELECT lat, lon, [lat, lon] AS origin FROM dense
    UNION
    SELECT d.lat, d.lon, origin
    FROM reached r
    JOIN dense d ON d.lat BETWEEN r.lat - 1 AND r.lat + 1 AND d.lon BETWEEN r.lon - 1 AND r.lon + 1
    WHERE origin < [d.lat, d.lon]
)
SELECT smallest[1] AS cell_lat, smallest[2] AS cell_lon, count(*) AS cell_count,
       sum(accidents)::BIGINT AS accidents, sum(failures)::BIGINT AS failures
FROM dense JOIN (SELECT lat, lon, min(origin) AS smallest FROM reached GROUP BY ALL) USING (lat, lon)
GROUP BY ALL
