SELECT blog_id,
    row_number() OVER (PARTITION BY blog_id ORDER BY num NULLS LAST, post_id) AS position,
    post_id, num, wc
FROM listed_bodies
