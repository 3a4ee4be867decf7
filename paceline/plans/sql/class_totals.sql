-- The interval report under both measures of distance.
WITH totals AS (
    SELECT measure, activity, cat2, round(sum(win_m), 2)::DOUBLE AS dist_m,
        3 * count(win_m) AS time_s, floor(1000 * time_s / (dist_m + 0.001))::BIGINT AS per_km
    FROM voted_windows GROUP BY measure, activity, cat2
)
SELECT * EXCLUDE (per_km), printf('%d:%02d', per_km // 60, per_km % 60) AS pace_min_km FROM totals
