SELECT * FROM power_boxes WHERE category <> 'all'
