SELECT athlete_id, activity_id, effort_id, start_index, end_index,
    CASE WHEN NOT isnan(dist) THEN dist END AS dist,
    CASE WHEN NOT isnan(avg_grade) THEN avg_grade END AS avg_grade, effort_date,
    CASE WHEN NOT isnan(avg_power) THEN avg_power END AS avg_power, duration
FROM saved_efforts
