SELECT id AS segment_id, (body ->> 'average_grade')::DOUBLE AS average_grade
FROM ride_answers WHERE request_path = '/segments/' || id
