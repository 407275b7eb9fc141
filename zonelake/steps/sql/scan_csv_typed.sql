SELECT * EXCLUDE (is_latest, passes) FROM typed_accidents
