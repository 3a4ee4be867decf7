WITH steps AS (
    SELECT activity, (100 * rise_m) / dist_m AS slope, dist_m / dt_s AS speed
    FROM clock_steps WHERE status = 'ok' AND dist_m > 0
)
SELECT round_even(slope, 0)::INT AS grade, count(*) AS steps,
    count(DISTINCT activity) AS activities, quantile_cont(speed, 0.25) AS q1,
    quantile_cont(speed, 0.5) AS median, quantile_cont(speed, 0.75) AS q3
FROM steps WHERE slope > -5 AND slope < 25 GROUP BY grade
