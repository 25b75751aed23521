WITH readings AS @timed(traffic_events),
by_event AS (
    SELECT hour(hour_ts)::INTEGER AS hour, count(*) AS events, avg(speed_kmh) AS event_speed,
           sum(speed_kmh * vehicle_count) / nullif(sum(vehicle_count), 0) AS vehicle_speed
    FROM readings GROUP BY ALL),
by_hour AS (
    SELECT hour(hour_ts)::INTEGER AS hour, count(*) AS road_hours, avg(avg_speed) AS hourly_speed
    FROM @rollup(traffic_events) GROUP BY ALL)
SELECT hour, events, road_hours, event_speed, hourly_speed, vehicle_speed
FROM by_event JOIN by_hour USING (hour)
