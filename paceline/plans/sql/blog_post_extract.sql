SELECT blog_id, post_id, num, published, wc FROM listed_bodies
