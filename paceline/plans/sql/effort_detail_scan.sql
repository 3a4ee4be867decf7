SELECT id AS effort_id, athlete_id, (body ->> '$.segment.id')::BIGINT AS segment_id,
    (body ->> 'start_index')::INT AS start_index, (body ->> 'end_index')::INT AS end_index,
    try_cast(rtrim(body ->> 'start_date_local', 'Z') AS TIMESTAMP) AS start_date_local,
    (body ->> 'average_watts')::DOUBLE AS average_watts,
    (body ->> 'elapsed_time')::BIGINT AS elapsed_time
FROM ride_answers WHERE request_path = '/segment_efforts/' || id
