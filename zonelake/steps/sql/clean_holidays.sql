SELECT * REPLACE (short_name(DIA) AS DIA) FROM assign_headers
