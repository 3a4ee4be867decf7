-- The newest good response to each path, and the id that ends the path.
SELECT *, try_cast(split_part(request_path, '/', 3) AS BIGINT) AS id
FROM good_ride_responses
QUALIFY row_number() OVER (PARTITION BY request_path ORDER BY fetched_at DESC, response_id DESC) = 1
