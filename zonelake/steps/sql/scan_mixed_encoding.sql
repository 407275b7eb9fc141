SELECT object_key, delivered_at, line_no, latin1, original AS text FROM raw_text
