SELECT * EXCLUDE (z_score) FROM scored_days
