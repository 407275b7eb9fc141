SELECT * EXCLUDE (is_latest, passes) FROM trusted_accidents
