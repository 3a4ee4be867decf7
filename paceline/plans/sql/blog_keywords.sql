WITH post_bodies AS MATERIALIZED (
    SELECT * FROM current_bodies SEMI JOIN post_scan USING (self_link)
)
SELECT blog_id, (row_number() OVER (PARTITION BY blog_id ORDER BY n DESC, term))::INT AS rank,
    term, n, n / max(n) OVER (PARTITION BY blog_id) AS weight
FROM ($collocations)
QUALIFY rank <= 50
