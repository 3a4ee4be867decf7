WITH steps AS (
    SELECT *, (floor(500 * lat), floor(500 * lon)) AS cell FROM clock_steps WHERE status = 'ok'
), runs AS (
    SELECT activity, min(point_time) AS started, count(DISTINCT cell) AS cells,
        sum(dist_m) / sum(dt_s) AS speed_m_s
    FROM steps GROUP BY activity
), visits AS (
    SELECT DISTINCT runs.*, cell FROM runs JOIN steps USING (activity)
), matches AS (
    SELECT a.activity, b.activity AS previous_activity, any_value(b.started) AS previous_start,
        count(*) / (any_value(a.cells + b.cells) - count(*)) AS overlap,
        any_value(a.speed_m_s - b.speed_m_s) AS gain_m_s
    FROM visits a JOIN visits b ON a.cell = b.cell AND b.started < a.started
    GROUP BY a.activity, b.activity HAVING overlap >= 0.5
)
SELECT * EXCLUDE (previous_start) FROM runs LEFT JOIN matches USING (activity)
QUALIFY row_number() OVER (
    PARTITION BY activity ORDER BY previous_start DESC, previous_activity) = 1
