SELECT source_key, dia, short_name(dia) AS short_name FROM holiday_records
