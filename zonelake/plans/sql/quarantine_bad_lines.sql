SELECT object_key, delivered_at, line_no,
       CASE WHEN fields IS NULL THEN 'misquoted' WHEN width = 0 THEN 'bad_header'
            ELSE 'too_wide' END AS reason,
       if(width > 0, len(fields), NULL)::INTEGER AS field_count, content
FROM raw_rows
WHERE NOT is_usable
