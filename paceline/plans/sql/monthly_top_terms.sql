WITH counts AS (
    SELECT t.blog_id, date_trunc('month', timezone('UTC', published_utc))::DATE AS month,
        form AS term, count(*) AS n
    FROM counted_terms t JOIN listed_bodies USING (post_id)
    WHERE published_utc IS NOT NULL GROUP BY ALL
)
SELECT c.blog_id, c.month,
    (row_number() OVER (PARTITION BY c.blog_id, c.month ORDER BY c.n DESC, c.term))::INT AS rank,
    c.term, c.n, coalesce(p.n, 0) AS previous_n
FROM counts c LEFT JOIN counts p
    ON p.blog_id = c.blog_id AND p.term = c.term AND p.month + INTERVAL 1 MONTH = c.month
QUALIFY rank <= 10
