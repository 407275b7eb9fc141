SELECT cause, count(*) AS accidents, count(*) FILTER (estado = 'SP') AS in_state
FROM accident_facts
WHERE NOT mechanical AND (cause LIKE '%mecânic%' OR cause LIKE '%mecanic%')
GROUP BY cause
