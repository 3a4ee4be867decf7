SELECT blog_id, term, n FROM term_families WHERE NOT is_pair
