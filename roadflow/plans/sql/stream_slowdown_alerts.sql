WITH usual AS (
    SELECT road_id, hour(hour_ts) AS hour, @day_type(hour_ts) AS day_type, avg(avg_speed) AS usual_speed
    FROM traffic_hourly_stats GROUP BY ALL HAVING count(*) >= 3)
SELECT id, road_id, name, event_ts, speed_kmh, usual_speed
FROM (SELECT *, hour(event_ts) AS hour, @day_type(event_ts) AS day_type FROM @timed(traffic_events))
JOIN usual USING (road_id, hour, day_type)
LEFT JOIN roads USING (road_id)
WHERE speed_kmh < round(usual_speed, 6) / 2
