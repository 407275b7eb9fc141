SELECT object_key, delivered_at, generate_subscripts(header, 1)::INTEGER AS column_no,
       unnest(header) AS column_name
FROM raw_headers
