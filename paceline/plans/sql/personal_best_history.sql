WITH efforts AS (
    SELECT DISTINCT effort_id, s.athlete_id, category, grade, effort_date, s.avg_power
    FROM study_efforts s JOIN saved_efforts USING (effort_id) WHERE s.avg_power IS NOT NULL
), records AS (
    SELECT *, max(avg_power) OVER (PARTITION BY athlete_id, category, grade
        ORDER BY effort_date, effort_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_power
    FROM efforts QUALIFY previous_power IS NULL OR avg_power > previous_power
)
SELECT *, lead(effort_date) OVER (
    PARTITION BY athlete_id, category, grade ORDER BY avg_power) AS beaten_on
FROM records
