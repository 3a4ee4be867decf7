WITH efforts AS (
    SELECT DISTINCT activity_id, effort_id, start_index, end_index
    FROM saved_efforts WHERE start_index <= end_index
), starts AS (
    SELECT a.*, count(*) AS overlap, min(b.start_index) = a.start_index AS opens
    FROM efforts a JOIN efforts b
        ON a.activity_id = b.activity_id AND a.start_index BETWEEN b.start_index AND b.end_index
    GROUP BY a.activity_id, a.effort_id, a.start_index, a.end_index
), blocks AS (
    SELECT *, count(DISTINCT start_index) FILTER (opens)
        OVER (PARTITION BY activity_id ORDER BY start_index) AS block
    FROM starts
)
SELECT activity_id, block::INT AS block, min(start_index) AS start_index,
    max(end_index) AS end_index, count(*) AS efforts, max(overlap) AS max_overlap
FROM blocks GROUP BY activity_id, block
