WITH needed AS (
    SELECT '/activities/' || activity_id AS request_path FROM activity_scan
    WHERE activity_type = 'Ride' AND activity_name IS DISTINCT FROM 'Gravel'
    UNION
    SELECT '/segment_efforts/' || effort_id FROM answered_ride_efforts
    UNION
    SELECT '/segments/' || segment_id
    FROM answered_ride_efforts JOIN effort_detail_scan USING (effort_id)
)
SELECT request_path, count(DISTINCT response_id) AS attempts,
    last(http_status ORDER BY fetched_at, response_id) AS last_status,
    max(fetched_at) AS last_attempt
FROM needed LEFT JOIN ride_responses USING (request_path)
WHERE request_path NOT IN (SELECT request_path FROM ride_answers)
GROUP BY request_path
