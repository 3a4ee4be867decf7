WITH latest AS (
    SELECT activity_id FROM current_activities
    QUALIFY row_number() OVER (
        PARTITION BY athlete_id ORDER BY start_date DESC, activity_id DESC) <= 10
)
SELECT * FROM archived_efforts
UNION ALL
SELECT * FROM ride_history_backfill SEMI JOIN latest USING (activity_id)
