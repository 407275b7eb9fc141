SELECT * EXCLUDE (object_key, delivered_at, is_latest) FROM delivered_holidays WHERE is_latest
