WITH steps AS (
    SELECT activity, point_time, sum(dist_m::DECIMAL(18, 4)) OVER track AS end_m,
        sum(dt_s::DECIMAL(18, 6)) OVER track AS end_s,
        end_m - dist_m::DECIMAL(18, 4) AS start_m, end_s - dt_s::DECIMAL(18, 6) AS start_s
    FROM clock_steps WHERE status = 'ok' WINDOW track AS (PARTITION BY activity ORDER BY point_time)
), ends AS (
    SELECT activity, point_time, end_m, end_s, unnest([400, 1000, 5000]) AS target_m FROM steps
), starts AS (
    SELECT activity, start_m, max(start_s) AS start_s FROM steps GROUP BY activity, start_m
)
SELECT ends.activity, target_m, (end_s - start_s)::DOUBLE AS time_s, point_time AS end_time
FROM ends ASOF JOIN starts ON ends.activity = starts.activity AND end_m - target_m >= start_m
QUALIFY row_number() OVER (PARTITION BY ends.activity, target_m ORDER BY time_s, end_time) = 1
