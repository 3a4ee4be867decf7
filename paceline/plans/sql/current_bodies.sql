SELECT * FROM post_bodies
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
