SELECT * FROM ride_history_backfill SEMI JOIN latest_activities USING (activity_id)
