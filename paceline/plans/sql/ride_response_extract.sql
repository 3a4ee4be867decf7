SELECT l.athlete_id, activity_id, effort_id, start_index, end_index, dist,
    average_grade AS avg_grade, start_date_local AS effort_date, average_watts AS avg_power,
    elapsed_time AS duration
FROM answered_ride_efforts l
JOIN effort_detail_scan USING (effort_id)
JOIN segment_scan USING (segment_id)
