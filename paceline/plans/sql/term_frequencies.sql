SELECT blog_id, term, count(*) AS n, count(DISTINCT post_id) AS posts
FROM counted_terms GROUP BY blog_id, term
