-- The normalised header of each raw accident file.
SELECT object_key, delivered_at, [replace(upper(strip(name)), ',', '') FOR name IN fields] AS header
FROM raw_fields
WHERE is_header
