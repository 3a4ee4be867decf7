SELECT 'file' AS source, *, NULL AS lap_kind FROM uploaded_points
UNION ALL
SELECT 'feed', activity, point_time, lat, lon, ele, extensions.hr, extensions.cad, lap_kind
FROM trackpoints
