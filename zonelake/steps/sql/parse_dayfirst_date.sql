SELECT record_id, data_inversa, as_date(data_inversa) AS DATA FROM accident_records
