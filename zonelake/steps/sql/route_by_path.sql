SELECT DISTINCT object_key,
       CASE WHEN object_key ILIKE '%datatran%' THEN 'accidents'
            WHEN object_key ILIKE '%feriado%' THEN 'holidays' END AS dataset,
       CASE WHEN dataset IS DISTINCT FROM 'holidays' THEN NULL WHEN object_key ILIKE '%nacional%' THEN 4
            WHEN object_key ILIKE '%estadual%' THEN 5 ELSE 6 END AS holiday_columns
FROM raw_lines
