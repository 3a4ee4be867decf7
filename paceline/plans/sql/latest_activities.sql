SELECT athlete_id,
    (row_number() OVER (PARTITION BY athlete_id ORDER BY start_date DESC, activity_id DESC))::INT
        AS rank,
    activity_id, activity_name, activity_type, start_date, distance / 1000 AS dist_km,
    average_speed * 3.6 AS speed_kmh
FROM current_activities
WHERE start_date > TIMESTAMPTZ '2022-03-01 00:00:00+00'
    AND start_date < TIMESTAMPTZ '2022-11-01 00:00:00+00'
QUALIFY rank <= 10
