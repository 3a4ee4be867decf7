WITH points AS (
    SELECT activity, received_at >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
        OR coalesce(epoch_us(received_at) - epoch_us(point_time) > 3600e6, false) AS delivered
    FROM trackpoints
), changes AS (
    SELECT activity, CASE WHEN bool_and(delivered) THEN 'new'
        WHEN bool_or(delivered) THEN 'rebuilt' ELSE 'kept' END AS change
    FROM points GROUP BY activity
)
SELECT * FROM interval_report JOIN changes USING (activity)
