SELECT athlete_id, scope AS category, grade, count(*) AS n, q1, median, q3,
    least(q1, min(avg_power) FILTER (side IS NULL)) AS whisker_lo,
    greatest(q3, max(avg_power) FILTER (side IS NULL)) AS whisker_hi, count(side) AS outliers
FROM fenced_efforts GROUP BY athlete_id, scope, grade, q1, median, q3
