FROM filter_state WHERE CAUSA_ACIDENTE ILIKE '%falhas mec%'
