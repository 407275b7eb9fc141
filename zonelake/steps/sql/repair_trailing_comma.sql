SELECT object_key, delivered_at, line_no, text FROM raw_text
