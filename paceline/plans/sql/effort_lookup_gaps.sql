WITH outcomes AS (
    SELECT activity_id, CASE WHEN e.athlete_id IS NULL THEN 'no_effort'
        WHEN s.segment_id IS NULL THEN 'no_segment'
        WHEN average_grade + average_watts IS NULL THEN 'no_values' ELSE 'usable' END AS outcome
    FROM effort_explode
    LEFT JOIN (SELECT DISTINCT * FROM effort_details) e USING (effort_id)
    LEFT JOIN road_segments s ON s.segment_id = e.segment_id
)
SELECT activity_id, athlete_id,
    activity_id IN (SELECT activity_id FROM activity_details) AS has_detail,
    count(outcome) AS listed, count(*) FILTER (outcome = 'no_effort') AS no_effort,
    count(*) FILTER (outcome = 'no_segment') AS no_segment,
    count(*) FILTER (outcome = 'no_values') AS no_values,
    count(*) FILTER (outcome = 'usable') AS usable
FROM current_activities LEFT JOIN outcomes USING (activity_id)
GROUP BY activity_id, athlete_id
