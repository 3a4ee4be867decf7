SELECT blog_id, family, first(spelling ORDER BY uses DESC, spelling) AS term,
    sum(uses)::BIGINT AS n, family LIKE '% %' AS is_pair
FROM (SELECT blog_id, family, spelling, count(*) AS uses FROM folded_uses GROUP BY ALL)
GROUP BY blog_id, family
