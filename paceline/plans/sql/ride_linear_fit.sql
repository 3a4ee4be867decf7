SELECT activity_id, count(*) AS n,
    CASE WHEN count(DISTINCT avg_grade) > 1 THEN regr_slope(avg_power, avg_grade) END AS slope,
    CASE WHEN count(DISTINCT avg_grade) > 1 THEN regr_intercept(avg_power, avg_grade)
    END AS intercept
FROM power_grade_bars WHERE avg_power IS NOT NULL GROUP BY activity_id
