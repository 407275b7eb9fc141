SELECT file_name, count(*) AS row_count FROM ingest_accident_files GROUP BY ALL
