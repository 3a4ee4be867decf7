-- Every entry of each activity's newest effort list.
WITH lists AS (
    SELECT * FROM activity_details
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC) = 1
)
SELECT athlete_id, activity_id, unnest(segment_efforts).id AS effort_id,
    (generate_subscripts(segment_efforts, 1) - 1)::INT AS position,
    unnest(segment_efforts).distance AS dist
FROM lists LEFT JOIN current_activities USING (activity_id)
