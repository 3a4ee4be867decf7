WITH counts AS (
    SELECT blog_id, form AS term, count(*) AS n, count(*) OVER (PARTITION BY form) AS blogs,
        count(DISTINCT blog_id) OVER () AS all_blogs
    FROM counted_terms GROUP BY blog_id, form
), scores AS (
    SELECT *, round(n * ln(all_blogs / blogs), 6) AS score FROM counts WHERE blogs < all_blogs
)
SELECT blog_id, (row_number() OVER (PARTITION BY blog_id ORDER BY score DESC, term))::INT AS rank,
    term, n, blogs, score
FROM scores QUALIFY rank <= 50
