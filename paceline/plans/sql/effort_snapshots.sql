WITH rides AS (
    SELECT athlete_id, activity_id,
        (row_number() OVER (PARTITION BY athlete_id ORDER BY rank))::INT AS ride_rank
    FROM latest_activities WHERE activity_type = 'Ride' AND activity_name IS DISTINCT FROM 'Gravel'
)
SELECT e.athlete_id, later.activity_id AS snapshot_id, later.ride_rank, e.activity_id, effort_id,
    avg_grade, avg_power
FROM road_ride_extract e
JOIN rides own ON own.activity_id = e.activity_id
JOIN rides later ON later.athlete_id = e.athlete_id AND later.ride_rank >= own.ride_rank
