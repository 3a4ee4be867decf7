SELECT athlete_id, activity_id, effort_id,
    CASE WHEN duration < 120 THEN 'anaerobic' ELSE 'aerobic' END AS category,
    round_even(avg_grade, 0)::INT AS grade, avg_grade, avg_power
FROM (
    SELECT * REPLACE (CASE WHEN NOT isnan(avg_power) THEN avg_power END AS avg_power)
    FROM saved_efforts
)
WHERE NOT isnan(avg_grade) AND avg_grade > -5 AND avg_grade < 25
    AND (avg_grade < 7 OR avg_power > 100)
