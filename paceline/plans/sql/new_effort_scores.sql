WITH efforts AS (
    SELECT DISTINCT effort_id, athlete_id,
        CASE WHEN elapsed_time < 120 THEN 'anaerobic' ELSE 'aerobic' END AS category,
        average_grade, average_watts
    FROM effort_details JOIN road_segments USING (segment_id)
    ANTI JOIN saved_efforts USING (effort_id)
    WHERE average_watts IS NOT NULL AND average_grade > -5 AND average_grade < 25
)
SELECT efforts.*,
    CASE WHEN average_grade >= x_min THEN a + b * ln(average_grade - x_min + 1)
    END AS expected_watts,
    CASE WHEN expected_watts > 0 THEN average_watts / expected_watts END AS score
FROM efforts LEFT JOIN log_fit USING (athlete_id, category)
