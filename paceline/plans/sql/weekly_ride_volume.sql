WITH rides AS (
    SELECT *, date_trunc('week', start_date_local::DATE + 6)::DATE AS week_end,
        CASE WHEN average_watts IS NOT NULL AND moving_time > 0 THEN moving_time END AS powered_s
    FROM current_activities WHERE is_road_ride
), weeks AS (
    SELECT athlete_id,
        unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM rides GROUP BY athlete_id
), totals AS (
    SELECT athlete_id, week_end, count(activity_id) AS rides,
        coalesce(sum(distance / 1000), 0) AS dist_km,
        coalesce(sum(moving_time), 0)::BIGINT AS moving_s,
        sum(average_watts * powered_s) / sum(powered_s) AS mean_watts
    FROM weeks LEFT JOIN rides USING (athlete_id, week_end) GROUP BY athlete_id, week_end
)
SELECT *,
    sum(dist_km) OVER (PARTITION BY athlete_id ORDER BY week_end ROWS 3 PRECEDING) AS dist_km_4w
FROM totals
