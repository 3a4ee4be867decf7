WITH angles AS (
    SELECT *,
        pow(sin(radians(lat - from_lat) / 2), 2) AS north,
        pow(sin(radians(lon - from_lon) / 2), 2) AS east,
        cos(radians(from_lat)) * cos(radians(lat)) AS cosines,
        CASE WHEN from_lon < 7.13 THEN 7042000 ELSE 8946000 END AS radius,
        from_lat + from_lon + lat + lon IS NOT NULL AS known
    FROM point_pairs
)
SELECT activity, tot_s,
    CASE WHEN known THEN round(2 * radius * asin(least(1, sqrt(north * (1 + cosines)))), 4)
    END AS dist_m,
    CASE WHEN known THEN round(2 * 6371008.3 * asin(least(1, sqrt(north + cosines * east))), 4)
    END AS true_m,
    ele, hr, cad
FROM angles
