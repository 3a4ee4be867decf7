-- DuckDB's patterns have no lookahead, so each clitic is first replaced by a word of its own.
WITH tokens AS (
    SELECT post_id, blog_id, regexp_extract_all(
        regexp_replace(replace(text, '''', ' '''),
            '''(?i:s|t|m|d|ll|re|ve)([^\p{L}\p{N}_]|$)', 'x \1', 'g'),
        '[\p{L}\p{N}_]+([-.][\p{L}\p{N}_]+|,\p{N}+)*|\.\.\.|--|[^ ]') AS found
    FROM post_text
)
SELECT post_id, blog_id, len(found)::INT AS wc FROM tokens
