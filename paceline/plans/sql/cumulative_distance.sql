SELECT activity, tot_s, dist_m,
    (sum(dist_m::DECIMAL(18, 4)) OVER (PARTITION BY activity ORDER BY tot_s))::DOUBLE AS tot_m,
    tot_m / tot_s AS pace_m_s
FROM step_distances
UNION ALL
SELECT activity, 0, 0, 0, NULL FROM step_distances WHERE tot_s = 1
