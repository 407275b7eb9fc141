SELECT estado, row_number() OVER (PARTITION BY estado ORDER BY count(*) DESC, cause)::INTEGER AS place,
       cause, count(*) AS accidents, count(*) / sum(count(*)) OVER (PARTITION BY estado) AS share
FROM accident_facts
WHERE estado IS NOT NULL AND cause IS NOT NULL
GROUP BY estado, cause
QUALIFY place <= 5
