-- The classified windows under both measures of distance, dist_m and true_m.
WITH steps AS (
    SELECT activity, tot_s, unnest(['dist_m', 'true_m']) AS measure,
        unnest([dist_m, true_m])::DECIMAL(18, 4) AS step
    FROM step_distances
), running AS (
    SELECT measure, activity, tot_s, sum(step) OVER (track ORDER BY tot_s) AS tot_m,
        sum(step) OVER track AS total, count(*) OVER track AS steps
    FROM steps WINDOW track AS (PARTITION BY measure, activity)
), windows AS (
    SELECT *, tot_m - lag(tot_m, 1, 0) OVER (PARTITION BY measure, activity ORDER BY tot_s) AS win_m
    FROM running WHERE tot_s % 3 = 0
), classes AS (
    SELECT *, CASE WHEN (win_m - 0.3) * steps > 3 * total THEN 1 ELSE 0 END AS cat FROM windows
)
SELECT measure, activity, tot_s, tot_m, win_m, cat,
    (sum(cat) OVER (PARTITION BY measure, activity ORDER BY tot_s ROWS 6 PRECEDING))::INT AS weight,
    (weight > 3)::INT AS cat2
FROM classes
