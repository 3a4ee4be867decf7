SELECT DISTINCT effort_id, scope, athlete_id, grade, avg_power, side
FROM fenced_efforts WHERE side IS NOT NULL
