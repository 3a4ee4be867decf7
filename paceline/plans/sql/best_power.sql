SELECT athlete_id, category, avg_grade + 0 AS avg_grade, max(avg_power) AS avg_power,
    avg_grade - min(avg_grade) OVER (PARTITION BY athlete_id, category) + 1 AS shifted_grade
FROM study_efforts WHERE avg_power IS NOT NULL GROUP BY athlete_id, category, avg_grade
