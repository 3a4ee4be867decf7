-- Each effort with power twice, judged among all of its grade and within its category.
WITH quartiles AS (
    SELECT *, quantile_cont(avg_power, 0.25) OVER box AS q1,
        quantile_cont(avg_power, 0.5) OVER box AS median,
        quantile_cont(avg_power, 0.75) OVER box AS q3
    FROM (SELECT *, unnest([category, 'all']) AS scope FROM study_efforts)
    WHERE avg_power IS NOT NULL WINDOW box AS (PARTITION BY athlete_id, scope, grade)
)
SELECT *, CASE WHEN avg_power < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
    WHEN avg_power > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
FROM quartiles
