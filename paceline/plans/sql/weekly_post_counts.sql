WITH weeks AS (
    SELECT blog_id,
        unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM listed_bodies GROUP BY blog_id
)
SELECT blog_id, week_end, count(num) AS posts
FROM weeks LEFT JOIN listed_bodies USING (blog_id, week_end) GROUP BY blog_id, week_end
