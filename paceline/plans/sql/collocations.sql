WITH words AS (
    SELECT *, sum(n) OVER (PARTITION BY blog_id) AS total FROM term_families WHERE NOT is_pair
), forms AS (
    SELECT DISTINCT blog_id, form, family, n, total
    FROM folded_uses JOIN words USING (blog_id, family)
), members AS (
    SELECT blog_id, term, n, unnest(string_split(family, ' ')) AS form, unnest([1, 2]) AS place
    FROM term_families WHERE is_pair
), pairs AS (
    SELECT blog_id, term, members.n, total, list(family) AS parts,
        first(forms.n ORDER BY place) AS a, last(forms.n ORDER BY place) AS b
    FROM members JOIN forms USING (blog_id, form) GROUP BY ALL
), likelihoods AS (
    SELECT blog_id, term, n, parts, unnest([1, 1, -1, -1]) AS sign,
        unnest([n, b - n, n, b - n]) AS hits, unnest([a, total - a, a, total - a]) AS trials,
        b / total AS overall
    FROM pairs WHERE a < total AND b < total
), phrases AS (
    SELECT blog_id, term, n, parts, 2 * sum(sign * (hits * ln(greatest(chance, 1e-10))
        + (trials - hits) * ln(greatest(1 - chance, 1e-10)))) AS score
    FROM (SELECT *, CASE sign WHEN 1 THEN hits / trials ELSE overall END AS chance FROM likelihoods)
    GROUP BY ALL HAVING score > 30
), shares AS (
    SELECT blog_id, family, n FROM words
    UNION ALL
    SELECT blog_id, unnest(parts), -n FROM phrases
)
SELECT blog_id, term, n, score FROM phrases
UNION ALL
SELECT blog_id, term, sum(shares.n)::BIGINT, NULL
FROM words JOIN shares USING (blog_id, family) GROUP BY blog_id, term HAVING sum(shares.n) > 0
