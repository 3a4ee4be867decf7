WITH laps AS (
    SELECT activity, lap_kind,
        row_number() OVER (PARTITION BY activity ORDER BY point_time NULLS FIRST, lat NULLS FIRST,
            lon NULLS FIRST, ele NULLS FIRST, extensions.hr NULLS FIRST, extensions.cad NULLS FIRST,
            lap_kind NULLS FIRST) - 1 AS tot_s
    FROM trackpoints
), running AS (
    SELECT activity, tot_s, lap_kind, count(*) OVER track AS steps,
        sum(true_m::DECIMAL(18, 4)) OVER (track ORDER BY tot_s) AS tot_m,
        sum(true_m::DECIMAL(18, 4)) OVER track AS total
    FROM step_distances JOIN laps USING (activity, tot_s) WINDOW track AS (PARTITION BY activity)
), settings AS (
    SELECT *, unnest([3, 7, 11]) AS vote_span
    FROM (SELECT *, unnest([0, 10, 30]) AS margin_cm_s FROM unnest([3, 5, 10]) t(window_steps))
), windows AS (
    SELECT *, tot_m - lag(tot_m, 1, 0) OVER (
        PARTITION BY window_steps, margin_cm_s, vote_span, activity ORDER BY tot_s) AS win_m
    FROM running JOIN settings ON tot_s % window_steps = 0
), votes AS (
    SELECT *, 2 * count(*) FILTER (
        100 * win_m * steps > window_steps * (margin_cm_s * steps + 100 * total)
    ) OVER (PARTITION BY window_steps, margin_cm_s, vote_span, activity ORDER BY tot_s
            ROWS vote_span - 1 PRECEDING) > vote_span AS fast
    FROM windows
)
SELECT window_steps, margin_cm_s, vote_span, count(tot_s) AS windows,
    count(*) FILTER (fast) AS fast_windows,
    count(*) FILTER (lap_kind IN ('work', 'rest')) AS labelled,
    count(*) FILTER (lap_kind = CASE WHEN fast THEN 'work' ELSE 'rest' END) AS agreeing
FROM settings LEFT JOIN votes USING (window_steps, margin_cm_s, vote_span)
GROUP BY window_steps, margin_cm_s, vote_span
