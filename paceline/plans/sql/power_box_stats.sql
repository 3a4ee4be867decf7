SELECT * EXCLUDE (category) FROM power_boxes WHERE category = 'all'
