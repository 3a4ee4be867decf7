WITH queue AS (
    SELECT activity_id,
        row_number() OVER (PARTITION BY athlete_id ORDER BY start_date, activity_id) AS place
    FROM current_activities WHERE start_date > TIMESTAMPTZ '2022-03-01 00:00:00+00'
)
SELECT athlete_id, ceil(place / 10)::INT AS batch, place::INT AS position, e.* EXCLUDE (athlete_id)
FROM ride_history_backfill e JOIN queue USING (activity_id)
