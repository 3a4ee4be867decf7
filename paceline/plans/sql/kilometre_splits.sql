WITH steps AS (
    SELECT *, sum(dist_m::DECIMAL(18, 4)) OVER (PARTITION BY activity ORDER BY point_time)
        - dist_m::DECIMAL(18, 4) AS earlier
    FROM clock_steps WHERE status = 'ok'
), splits AS (
    SELECT activity, floor(earlier / 1000)::INT + 1 AS km,
        sum(dist_m::DECIMAL(18, 4))::DOUBLE AS dist_m, sum(dt_s) AS time_s,
        sum(greatest(rise_m, 0)) AS climb_m
    FROM steps GROUP BY activity, km
)
SELECT * EXCLUDE (per_km), printf('%d:%02d', per_km // 60, per_km % 60) AS pace_min_km
FROM (SELECT *, floor(1000 * time_s / (dist_m + 0.001))::BIGINT AS per_km FROM splits)
