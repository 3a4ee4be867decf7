SELECT blog_id,
    (row_number() OVER (PARTITION BY blog_id
        ORDER BY published_utc DESC NULLS LAST, self_link))::INT AS rank,
    self_link, title, published_utc
FROM post_scan QUALIFY rank <= 100
