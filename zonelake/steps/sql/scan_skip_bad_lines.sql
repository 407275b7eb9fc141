SELECT object_key, delivered_at, line_no, (width - len(fields))::INTEGER AS padded_fields
FROM raw_rows
WHERE is_usable
