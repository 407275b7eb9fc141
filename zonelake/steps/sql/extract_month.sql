SELECT record_id AS RECORD_ID, DATA, MES FROM clean_accidents
