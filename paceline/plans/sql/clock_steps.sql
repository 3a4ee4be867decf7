-- Steps between fixes, with both their ends.
WITH fixes AS (
    SELECT activity, point_time, lat, lon, ele FROM trackpoints
    WHERE point_time IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY activity, point_time ORDER BY lat, lon, ele NULLS FIRST) = 1
), pairs AS (
    SELECT *, lag(lat) OVER track AS from_lat, lag(lon) OVER track AS from_lon,
        (epoch_us(point_time) - epoch_us(lag(point_time) OVER track)) / 1e6 AS dt_s,
        round(ele - lag(ele) OVER track, 4) AS rise_m
    FROM fixes WINDOW track AS (PARTITION BY activity ORDER BY point_time)
)
SELECT *,
    round(2 * 6371008.3 * asin(least(1, sqrt(pow(sin(radians(lat - from_lat) / 2), 2)
        + cos(radians(from_lat)) * cos(radians(lat)) * pow(sin(radians(lon - from_lon) / 2), 2)
    ))), 4) AS dist_m,
    CASE WHEN dt_s > 10 THEN 'pause' WHEN dist_m > 30 * dt_s THEN 'jump' ELSE 'ok' END AS status
FROM pairs WHERE dt_s IS NOT NULL
