WITH posts AS (
    SELECT *, (epoch_us(published_utc) - lag(epoch_us(published_utc))
            OVER (PARTITION BY blog_id ORDER BY published_utc)) / 86400e6 AS gap,
        week_end - 7 * (dense_rank() OVER (PARTITION BY blog_id ORDER BY week_end))::INT AS streak
    FROM listed_bodies WHERE published_utc IS NOT NULL
)
SELECT blog_id, count(*) AS posts, sum(wc)::BIGINT AS words, median(wc) AS median_wc,
    median(gap) AS median_gap_days, max(gap) AS max_gap_days, max(weeks)::INT AS longest_streak
FROM (SELECT *, count(DISTINCT week_end) OVER (PARTITION BY blog_id, streak) AS weeks FROM posts)
GROUP BY blog_id
