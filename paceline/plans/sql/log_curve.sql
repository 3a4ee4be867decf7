SELECT athlete_id, category, 'log' AS model,
    (row_number() OVER (PARTITION BY athlete_id, category ORDER BY avg_grade) - 1)::INT AS i,
    round(avg_grade, 9) AS x, a + b * ln(shifted_grade) AS y
FROM log_fit JOIN best_power USING (athlete_id, category) WHERE n > 1
