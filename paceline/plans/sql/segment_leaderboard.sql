WITH bests AS (
    SELECT *, count(*) OVER athlete AS attempts
    FROM (SELECT DISTINCT * FROM effort_details WHERE average_watts IS NOT NULL)
    WINDOW athlete AS (PARTITION BY segment_id, athlete_id)
    QUALIFY row_number() OVER (athlete ORDER BY average_watts DESC, start_date_local, effort_id) = 1
)
SELECT segment_id,
    (row_number() OVER (PARTITION BY segment_id
        ORDER BY average_watts DESC, start_date_local, effort_id))::INT AS rank,
    athlete_id, effort_id, average_watts, attempts, average_grade
FROM bests JOIN road_segments USING (segment_id)
QUALIFY rank <= 10
