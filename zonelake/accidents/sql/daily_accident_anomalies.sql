SELECT *, avg(accidents) OVER baseline AS baseline_mean,
       stddev_samp(accidents) OVER baseline AS baseline_sd,
       CASE WHEN min(accidents) OVER baseline < max(accidents) OVER baseline
            THEN (accidents - baseline_mean) / baseline_sd END AS score
FROM state_days
WINDOW baseline AS (PARTITION BY estado ORDER BY accident_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline = 28
