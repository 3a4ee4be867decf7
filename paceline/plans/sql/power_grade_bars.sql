SELECT athlete_id, activity_id, effort_id, avg_grade,
    CASE WHEN NOT isnan(avg_power) THEN avg_power END AS avg_power
FROM saved_efforts WHERE NOT isnan(avg_grade) AND avg_grade > -3 AND avg_grade < 24
