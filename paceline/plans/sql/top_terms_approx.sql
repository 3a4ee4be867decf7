SELECT (row_number() OVER (ORDER BY count(*) DESC, form))::INT AS rank, form AS term,
    count(*) AS n, (sum(count(*)) OVER ())::BIGINT AS total
FROM counted_terms GROUP BY form QUALIFY rank <= 50
