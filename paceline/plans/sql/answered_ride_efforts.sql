-- The efforts that the response log lists for its road rides.
WITH lists AS (
    SELECT s.athlete_id, activity_id, json_extract(body, '$.segment_efforts[*]') AS entries
    FROM activity_scan s JOIN ride_answers ON request_path = '/activities/' || activity_id
    WHERE activity_type = 'Ride' AND activity_name IS DISTINCT FROM 'Gravel'
)
SELECT athlete_id, activity_id, (entry ->> 'id')::BIGINT AS effort_id,
    first((entry ->> 'distance')::DOUBLE ORDER BY place) AS dist
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM lists)
GROUP BY athlete_id, activity_id, effort_id
