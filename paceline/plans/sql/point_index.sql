SELECT activity,
    row_number() OVER (PARTITION BY activity ORDER BY point_time NULLS FIRST, lat NULLS FIRST,
        lon NULLS FIRST, ele NULLS FIRST, extensions.hr NULLS FIRST, extensions.cad NULLS FIRST
    ) - 1 AS tot_s,
    point_time, lat, lon, ele, extensions.hr AS hr, extensions.cad AS cad
FROM trackpoints
