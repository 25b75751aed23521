SELECT road_id, name, latitude, longitude, event_ts, speed_kmh, vehicle_count, speed_kmh < 20 AS congested
FROM @timed(traffic_events) JOIN roads USING (road_id)
QUALIFY row_number() OVER (PARTITION BY road_id ORDER BY event_ts DESC, id DESC) = 1
