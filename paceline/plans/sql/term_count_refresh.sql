WITH early_fetches AS (
    SELECT * FROM post_bodies WHERE fetched_at < TIMESTAMPTZ '2022-01-01 00:00:00+00'
), uses AS (
    SELECT blog_id, form, true AS early
    FROM (WITH post_bodies AS (SELECT * FROM early_fetches) SELECT * FROM ($counted_terms))
    UNION ALL
    SELECT blog_id, form, false FROM counted_terms
)
SELECT blog_id, form AS term, count(*) FILTER (early) AS n_before, count(*) FILTER (NOT early) AS n
FROM uses GROUP BY blog_id, form
