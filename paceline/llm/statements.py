"""DuckDB reference queries for results expressible in SQL. Suitable only for small tables."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_EXPLODED_WORDS_SQL = f"""
    SELECT doc_id, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents)
"""

TEXT_METRICS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS words,
        list_filter(string_split(whole, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM ({_EXPLODED_WORDS_SQL}) WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT * FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeats, range(3) steps(step) GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words || [''], '')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

JACCARD_CLASSES_SQL = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w,
        lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM ({_EXPLODED_WORDS_SQL}) WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 4, 1)
), sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reach.doc_id, links.other FROM reach JOIN links ON reach.other = links.doc_id
)
SELECT doc_id, min(other) AS class_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reach.doc_id) AS n_links
FROM reach GROUP BY doc_id
"""
