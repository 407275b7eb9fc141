SELECT * EXCLUDE (object_key, delivered_at, line_no, is_latest, passes)
FROM typed_accidents
WHERE is_latest AND passes
