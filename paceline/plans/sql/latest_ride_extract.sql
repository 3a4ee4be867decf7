WITH latest AS (
    SELECT last(activity_id ORDER BY start_date, activity_id) AS activity_id
    FROM current_activities GROUP BY athlete_id
), failed AS (
    SELECT * FROM list_entries ANTI JOIN activity_efforts USING (activity_id, effort_id)
)
SELECT e.* FROM activity_efforts e
JOIN latest USING (activity_id)
JOIN effort_explode l USING (activity_id, effort_id)
WHERE NOT EXISTS (
    SELECT 1 FROM failed f WHERE f.activity_id = e.activity_id AND f.position < l.position)
