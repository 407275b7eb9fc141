SELECT cidade, count(*) AS accidents, count(*) FILTER (mechanical) AS failures,
       failures / accidents AS failure_share, rank() OVER (ORDER BY failures DESC) AS place
FROM accident_facts
WHERE estado = 'SP' AND cidade IS NOT NULL
GROUP BY cidade
