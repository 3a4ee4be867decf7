-- The complete points in the newest upload of each GPX file.
WITH files AS (
    SELECT * FROM gpx_files WHERE ends_with(file_name, '.gpx')
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC) = 1
), elements AS (
    SELECT file_name, unnest(regexp_extract_all(
        file_text, '(?s)<(\w+:)?trkpt(\s[^<>]*)?/>|<(\w+:)?trkpt[\s>].*?</(\w+:)?trkpt\s*>')) AS xml
    FROM files
)
SELECT file_name AS activity,
    try_cast(regexp_replace(regexp_extract(xml, '[<:]time>\s*([^<\s]*)', 1), '(T[\d:.]+)$', '\1Z')
        AS TIMESTAMPTZ) AS point_time,
    try_cast(regexp_extract(xml, '\slat\s*=\s*["'']([^"'']*)', 1) AS DOUBLE) AS lat,
    try_cast(regexp_extract(xml, '\slon\s*=\s*["'']([^"'']*)', 1) AS DOUBLE) AS lon,
    try_cast(regexp_extract(xml, '[<:]ele>([^<]*)', 1) AS DOUBLE) AS ele,
    try_cast(regexp_extract(xml, '[<:]hr>([^<]*)', 1) AS INT) AS hr,
    try_cast(regexp_extract(xml, '[<:]cad>([^<]*)', 1) AS INT) AS cad
FROM elements
