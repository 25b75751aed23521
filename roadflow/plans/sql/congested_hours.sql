SELECT * FROM @congested_hours(raw_events) ORDER BY congested_hours DESC, road_id NULLS FIRST
