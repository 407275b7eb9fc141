SELECT weather, lanes, day_phase, mechanical, count(*) AS accidents,
       avg((dead + injured > 0)::INTEGER) AS victim_rate, avg((dead > 0)::INTEGER) AS fatal_rate,
       avg(dead + injured) AS mean_victims
FROM accident_facts
WHERE dead >= 0 AND injured >= 0
GROUP BY ALL
