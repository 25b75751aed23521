WITH slow AS (SELECT * FROM @timed(raw_events) WHERE speed_kmh >= 0 AND speed_kmh < 20)
SELECT DISTINCT g.road_id, g.event_ts AS gps_ts
FROM slow g
JOIN slow s ON s.road_id = g.road_id
 AND s.event_ts BETWEEN g.event_ts - INTERVAL 300 SECOND AND g.event_ts + INTERVAL 300 SECOND
WHERE g.source = 'gps' AND s.source = 'sensor'
