SELECT * EXCLUDE (object_key, delivered_at, is_latest) FROM delivered_accidents WHERE is_latest
