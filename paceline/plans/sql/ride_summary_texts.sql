SELECT activity_id, concat_ws(chr(10),
    'Name: ' || coalesce(regexp_replace(activity_name, '[\r\n]', ' ', 'g'), 'None'),
    'Date: ' || strftime(start_date_local, '%Y-%m-%d %H:%M:%S'),
    'Dist: ' || coalesce(round(distance::DECIMAL(24, 9) * 0.001, 2)::VARCHAR, 'None') || ' km',
    'Elevation: ' || coalesce(round(total_elevation_gain::DECIMAL(24, 9), 2) || ' m', 'None'),
    'Time: ' || CASE WHEN moving_time >= 0 THEN printf('%d:%02d:%02d',
        moving_time // 3600, moving_time // 60 % 60, moving_time % 60) ELSE 'None' END,
    'Speed: ' || coalesce(round(average_speed::DECIMAL(24, 9) * 3.6, 2)::VARCHAR, 'None')
        || ' km/h',
    'Power: ' || coalesce(round(average_watts::DECIMAL(24, 9), 1)::VARCHAR, 'None') || ' w',
    '') AS summary
FROM current_activities WHERE is_road_ride
