SELECT * EXCLUDE (record_id) FROM clean_accidents
