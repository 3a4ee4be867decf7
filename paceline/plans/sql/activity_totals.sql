WITH totals AS (
    SELECT activity, count(*) AS points, count(*) - 1 AS max_tot_s,
        sum(dist_m::DECIMAL(18, 4))::DOUBLE AS dist_m, sum(true_m::DECIMAL(18, 4))::DOUBLE AS true_m
    FROM point_index LEFT JOIN step_distances USING (activity, tot_s)
    GROUP BY activity
)
SELECT *, 0.1 + dist_m / max_tot_s AS mean_m_s FROM totals
