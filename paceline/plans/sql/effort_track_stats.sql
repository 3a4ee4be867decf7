SELECT effort_id, activity_id, count(*) AS points, bool_or(tot_s = end_index) AS complete,
    avg(p.hr) AS mean_hr, max(p.hr) AS max_hr,
    coalesce(sum(true_m::DECIMAL(18, 4)) FILTER (tot_s > start_index), 0)::DOUBLE AS track_m,
    last(p.ele ORDER BY tot_s) - first(p.ele ORDER BY tot_s) AS rise_m
FROM (SELECT DISTINCT effort_id, activity_id, start_index, end_index FROM saved_efforts)
JOIN point_index p ON activity = activity_id || '.gpx' AND tot_s BETWEEN start_index AND end_index
LEFT JOIN step_distances USING (activity, tot_s)
GROUP BY effort_id, activity_id
