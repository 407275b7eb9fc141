FROM raw_to_trusted
