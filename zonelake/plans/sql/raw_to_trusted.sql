SELECT object_key AS in_key, delivered_at, 'trusted/' || file_name AS out_key,
       (SELECT count(*) FROM raw_rows r
        WHERE r.object_key = f.object_key AND r.delivered_at = f.delivered_at AND is_usable) AS row_count
FROM raw_files f
