SELECT record_id AS RECORD_ID, * EXCLUDE (record_id)
FROM clean_accidents
WHERE CAUSA_ACIDENTE ILIKE '%falhas mec%'
