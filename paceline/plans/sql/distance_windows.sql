SELECT activity, tot_s,
    (sum(dist_m::DECIMAL(18, 4)) OVER (PARTITION BY activity ORDER BY tot_s ROWS 2 PRECEDING)
    )::DOUBLE AS dist_m,
    tot_m
FROM cumulative_distance
QUALIFY tot_s % 3 = 0
