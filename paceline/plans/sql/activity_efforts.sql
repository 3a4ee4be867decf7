-- The efforts of all activities whose detail and segment are known.
SELECT l.athlete_id, activity_id, effort_id, start_index, end_index, dist,
    average_grade AS avg_grade, start_date_local AS effort_date, average_watts AS avg_power,
    elapsed_time AS duration
FROM effort_explode l
JOIN (SELECT DISTINCT * FROM effort_details) USING (effort_id)
JOIN road_segments USING (segment_id)
