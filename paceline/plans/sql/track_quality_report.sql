WITH of_points AS (
    SELECT activity, count(*) AS points, count(*) - count(point_time) AS untimed,
        count(*) - count(lat + lon) AS unlocated,
        count(point_time) - count(DISTINCT point_time) AS repeated_times,
        count(*) FILTER (epoch_us(received_at) - epoch_us(point_time) > 3600e6) AS late
    FROM trackpoints GROUP BY activity
)
SELECT of_points.*, count(*) FILTER (status = 'pause') AS pauses,
    count(*) FILTER (status = 'jump') AS jumps,
    coalesce(sum(dt_s) FILTER (status = 'ok'), 0) AS moving_s
FROM of_points LEFT JOIN clock_steps USING (activity)
GROUP BY ALL
