SELECT object_key, delivered_at, dataset, delimiter FROM raw_files
