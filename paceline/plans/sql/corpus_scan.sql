SELECT * FROM post_text SEMI JOIN listed_bodies USING (post_id)
