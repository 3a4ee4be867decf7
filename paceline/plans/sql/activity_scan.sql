WITH lists AS (
    SELECT *, json_extract(body, '$[*]') AS items
    FROM good_ride_responses WHERE request_path = '/athlete/activities'
), listed AS (
    SELECT athlete_id, fetched_at, response_id, unnest(items) AS item,
        generate_subscripts(items, 1) AS place
    FROM lists
)
SELECT (item ->> 'id')::BIGINT AS activity_id, athlete_id, item ->> 'name' AS activity_name,
    item ->> 'type' AS activity_type, try_cast(item ->> 'start_date' AS TIMESTAMPTZ) AS start_date,
    try_cast(rtrim(item ->> 'start_date_local', 'Z') AS TIMESTAMP) AS start_date_local,
    (item ->> 'distance')::DOUBLE AS distance,
    (item ->> 'total_elevation_gain')::DOUBLE AS total_elevation_gain,
    (item ->> 'moving_time')::BIGINT AS moving_time,
    (item ->> 'average_speed')::DOUBLE AS average_speed,
    (item ->> 'average_watts')::DOUBLE AS average_watts, fetched_at
FROM listed WHERE activity_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY activity_id ORDER BY fetched_at DESC, response_id DESC, place) = 1
