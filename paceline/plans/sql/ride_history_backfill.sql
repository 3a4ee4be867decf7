SELECT e.* FROM activity_efforts e JOIN current_activities USING (activity_id) WHERE is_road_ride
