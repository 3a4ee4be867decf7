WITH calls AS (
    SELECT DISTINCT response_id, athlete_id, request_path, fetched_at,
        time_bucket(INTERVAL 15 MINUTES, fetched_at) AS quarter_start,
        coalesce(http_status = 429, false) AS refused,
        response_id IN (SELECT response_id FROM good_ride_responses) AS good
    FROM ride_responses
), judged AS (
    SELECT *,
        request_path != '/athlete/activities' AND count(*) FILTER (good) OVER (
            PARTITION BY athlete_id, request_path ORDER BY fetched_at, response_id) > 1 AS again,
        bool_or(refused) OVER (
            PARTITION BY athlete_id, quarter_start ORDER BY fetched_at, response_id) AS over_quota
    FROM calls
)
SELECT athlete_id, quarter_start, count(*) AS calls, count(*) FILTER (refused) AS limited,
    count(*) FILTER (NOT refused AND NOT good) AS failed,
    count(*) FILTER (good AND again) AS repeated, count(*) FILTER (good AND NOT again) AS useful,
    CASE WHEN limited > 0 THEN count(*) FILTER (NOT over_quota) END AS calls_before_limit,
    (epoch_us(quarter_start) + 900000000 - epoch_us(min(fetched_at) FILTER (refused)))
        % 900000000 / 1e6 AS wait_s
FROM judged GROUP BY athlete_id, quarter_start
