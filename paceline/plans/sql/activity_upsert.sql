WITH versions AS (
    SELECT * EXCLUDE (is_road_ride), false AS is_change FROM current_activities
    UNION ALL
    SELECT *, true FROM activity_scan
)
SELECT * EXCLUDE (is_change), CASE WHEN NOT is_change THEN 'kept'
    WHEN count(*) OVER (PARTITION BY activity_id) = 1 THEN 'inserted' ELSE 'updated' END AS action
FROM versions
QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC, is_change) = 1
