SELECT athlete_id, scope AS category, count(*) AS n, min(avg_grade) AS min_grade,
    max(avg_grade) AS max_grade, min(avg_power) AS min_power, max(avg_power) AS max_power
FROM (SELECT *, unnest([category, 'all']) AS scope FROM study_efforts)
GROUP BY athlete_id, scope
