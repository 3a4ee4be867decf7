WITH changes AS (
    SELECT *, cat2 IS DISTINCT FROM lag(cat2) OVER (PARTITION BY activity ORDER BY tot_s) AS opens
    FROM voted_windows WHERE measure = 'dist_m'
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY activity ORDER BY tot_s))::BIGINT AS bout
    FROM changes
), bouts AS (
    SELECT activity, bout, cat2, min(tot_s) - 3 AS start_s, max(tot_s) AS end_s,
        round(sum(win_m), 2)::DOUBLE AS dist_m, 3 * count(win_m) AS time_s,
        floor(1000 * time_s / (dist_m + 0.001))::BIGINT AS per_km
    FROM numbered GROUP BY activity, bout, cat2
)
SELECT * EXCLUDE (per_km), printf('%d:%02d', per_km // 60, per_km % 60) AS pace_min_km,
    (SELECT avg(hr) FROM point_index p
     WHERE p.activity = b.activity AND tot_s > start_s AND tot_s <= end_s) AS mean_hr
FROM bouts b
