SELECT b.blog_id, post_id, left(title, 3) AS num, published, wc, published_utc,
    date_trunc('week', timezone('UTC', published_utc)::DATE + 6)::DATE AS week_end
FROM current_bodies b JOIN post_scan USING (self_link) JOIN post_word_counts USING (post_id)
