SELECT *, activity_type = 'Ride' AND activity_name IS DISTINCT FROM 'Gravel' AS is_road_ride
FROM activity_summaries
QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC) = 1
