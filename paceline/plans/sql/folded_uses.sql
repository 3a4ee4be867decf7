-- Every use of a word or a pair, with the family it folds into and its spelling there.
WITH uses AS (
    SELECT blog_id, term, form FROM counted_terms
    UNION ALL
    SELECT a.blog_id, a.term || ' ' || b.term, a.form || ' ' || b.form
    FROM counted_terms a JOIN counted_terms b ON a.post_id = b.post_id AND a.pos + 1 = b.pos
), singulars AS (
    SELECT DISTINCT blog_id, form FROM uses WHERE form NOT LIKE '%s'
)
SELECT uses.blog_id, uses.form, coalesce(s.form, uses.form) AS family,
    CASE WHEN s.form IS NULL THEN term ELSE left(term, -1) END AS spelling
FROM uses LEFT JOIN singulars s ON s.blog_id = uses.blog_id AND s.form || 's' = uses.form
