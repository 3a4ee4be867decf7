WITH posts AS (
    SELECT post_id, blog_id, list_filter(
        list_transform(regexp_extract_all(text, '[\p{L}\p{N}_][\p{L}\p{N}_'']*'),
            lambda word: regexp_replace(word, '''[sS]$', '')),
        lambda word: NOT regexp_full_match(word, '\p{Nd}+')) AS terms
    FROM post_text
)
SELECT post_id, (generate_subscripts(terms, 1) - 1)::INT AS pos, blog_id, unnest(terms) AS term
FROM posts
