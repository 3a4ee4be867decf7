SELECT coalesce(stored.segment_id, fetched.segment_id) AS segment_id,
    CASE WHEN fetched.segment_id IS NULL THEN stored.average_grade ELSE fetched.average_grade
    END AS average_grade,
    stored.average_grade AS previous_grade,
    CASE WHEN stored.segment_id IS NULL THEN 'inserted'
        WHEN fetched.segment_id IS NULL THEN 'kept'
        WHEN fetched.average_grade IS DISTINCT FROM stored.average_grade THEN 'updated'
        ELSE 'kept' END AS action
FROM road_segments stored FULL JOIN segment_scan fetched ON stored.segment_id = fetched.segment_id
