WITH archive AS (
    SELECT DISTINCT * FROM archived_efforts
), changed AS (
    SELECT * FROM ride_history_backfill EXCEPT SELECT * FROM archive
)
SELECT changed.*, CASE WHEN archive.athlete_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM changed LEFT JOIN archive USING (activity_id, effort_id)
UNION ALL
SELECT *, 'kept' FROM archive ANTI JOIN changed USING (activity_id, effort_id)
