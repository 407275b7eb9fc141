SELECT holiday_date, if(source_key ILIKE '%nacional%', NULL, holiday_state) AS estado,
       if(source_key ILIKE '%nacional%' OR source_key ILIKE '%estadual%', NULL, code) AS codigo_municipio,
       count(*) AS entries, list_sort(list_distinct(list(category))) AS categories
FROM holiday_facts
GROUP BY ALL
