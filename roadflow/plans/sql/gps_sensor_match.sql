WITH readings AS (
    SELECT * FROM @timed(raw_events) WHERE road_id IS NOT NULL AND isfinite(speed_kmh) AND speed_kmh >= 0),
detector AS (
    SELECT road_id, event_ts, avg(speed_kmh) AS speed FROM readings WHERE source = 'sensor' GROUP BY ALL),
pairs AS (
    SELECT g.road_id, g.speed_kmh,
           CASE WHEN g.event_ts <= d.event_ts + INTERVAL 600 SECOND THEN d.speed END AS detected
    FROM (SELECT * FROM readings WHERE source = 'gps') g
    ASOF LEFT JOIN detector d ON g.road_id = d.road_id AND g.event_ts >= d.event_ts)
SELECT road_id, count(*) AS gps_events, count(detected) AS matched,
       avg(speed_kmh) FILTER (WHERE detected IS NOT NULL) AS gps_speed, avg(detected) AS sensor_speed,
       avg(abs(speed_kmh - detected)) AS mean_abs_diff
FROM pairs
GROUP BY road_id
