-- Knows all numeric character references, but only the common named ones.
WITH stripped AS (
    SELECT post_id, blog_id, regexp_replace(coalesce(html, ''),
        '(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->'
            || '|<[a-z/!?]([^>"'']|"[^"]*"|''[^'']*'')*>', ' ', 'g') AS encoded
    FROM current_bodies
), decoded AS (
    SELECT post_id, blog_id, list_transform(
        regexp_extract_all(encoded, '&#?\w+;|&|[^&]+'),
        lambda piece: CASE
            WHEN piece SIMILAR TO '&#\d+;' THEN chr(piece[3:-2]::INT)
            WHEN piece SIMILAR TO '&#[xX][0-9a-fA-F]+;' THEN chr(('0x' || piece[4:-2])::INT)
            ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"',
                '&apos;': '''', '&nbsp;': ' ', '&hellip;': '…', '&ndash;': '–', '&mdash;': '—',
                '&copy;': '©', '&euro;': '€', '&eacute;': 'é'}[piece], piece) END) AS pieces
    FROM stripped
)
SELECT post_id, blog_id,
    trim(regexp_replace(array_to_string(pieces, ''), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS text
FROM decoded
