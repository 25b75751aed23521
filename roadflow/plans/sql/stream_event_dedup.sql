SELECT DISTINCT event_id, road_id, event_ts, speed_kmh, vehicle_count
FROM @timed(raw_events)
WHERE event_id <> ''
