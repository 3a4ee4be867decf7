WITH fits AS (
    SELECT athlete_id, category, count(*) AS n, min(avg_grade) AS x_min,
        CASE WHEN n > 1 THEN regr_intercept(avg_power, ln(shifted_grade)) END AS a,
        CASE WHEN n > 1 THEN regr_slope(avg_power, ln(shifted_grade)) END AS b
    FROM best_power GROUP BY athlete_id, category
)
SELECT fits.*, sqrt(avg(pow(avg_power - a - b * ln(shifted_grade), 2))) AS rmse
FROM fits JOIN best_power USING (athlete_id, category) GROUP BY ALL
