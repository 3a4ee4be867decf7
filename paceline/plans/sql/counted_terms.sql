SELECT *, lower(term) AS form
FROM term_tokens WHERE lower(term) NOT IN (SELECT word FROM stopword_list)
