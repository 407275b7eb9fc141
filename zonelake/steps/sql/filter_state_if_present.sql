SELECT * EXCLUDE (is_latest, dataset, nationwide, passes)
FROM trusted_holidays
WHERE dataset = 'holidays' AND passes
