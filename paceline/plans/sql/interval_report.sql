SELECT * EXCLUDE (measure) FROM class_totals WHERE measure = 'dist_m'
