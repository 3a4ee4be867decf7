WITH steps AS (
    SELECT *, 2 * asin(least(1, sqrt(pow(sin(radians(lat - from_lat) / 2), 2)
        * (1 + cos(radians(from_lat)) * cos(radians(lat)))))) AS angle
    FROM clock_steps WHERE status = 'ok'
)
SELECT floor(from_lat)::INT AS lat_cell, floor(from_lon)::INT AS lon_cell, count(*) AS steps,
    count(DISTINCT activity) AS activities, sum(dist_m::DECIMAL(18, 4))::DOUBLE AS true_m,
    sum(angle * CASE WHEN from_lon < 7.13 THEN 7042000 ELSE 8946000 END) AS tuned_m,
    true_m / nullif(sum(angle), 0) AS radius_m
FROM steps GROUP BY lat_cell, lon_cell
