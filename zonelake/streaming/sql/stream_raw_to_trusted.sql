FROM ingest_accident_files
