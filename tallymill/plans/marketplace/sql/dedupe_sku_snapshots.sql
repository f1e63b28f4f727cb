SELECT * EXCLUDE (edition) FROM ${best_readings} WHERE edition = 'live'
