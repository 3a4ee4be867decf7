SELECT DISTINCT * EXCLUDE (payload), CASE WHEN json_valid(payload) THEN payload::JSON END AS body
FROM ride_responses WHERE http_status = 200 AND json_valid(payload)
