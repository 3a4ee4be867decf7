WITH lists AS (
    SELECT *, CASE WHEN json_valid(payload) THEN json_extract(payload, '$.items[*]') END AS items
    FROM post_listings WHERE http_status = 200
), listed AS (
    SELECT blog_id, fetched_at, listing_id, unnest(items) AS item,
        generate_subscripts(items, 1) AS place
    FROM lists
)
SELECT item ->> 'selfLink' AS self_link, blog_id, item ->> 'title' AS title,
    item ->> 'published' AS published,
    CASE WHEN regexp_full_match(upper(published),
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
        THEN try_cast(upper(published) AS TIMESTAMPTZ) END AS published_utc,
    week(timezone('UTC', published_utc))::INT AS iso_week
FROM listed WHERE self_link IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY self_link ORDER BY fetched_at DESC, listing_id DESC, place) = 1
