SELECT * FROM list_entries WHERE effort_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY activity_id, effort_id ORDER BY position) = 1
