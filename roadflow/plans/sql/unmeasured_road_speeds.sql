WITH RECURSIVE links AS MATERIALIZED @neighbors(),
speeds (road_id, hour, speed, hops) USING KEY (road_id, hour) AS (
    SELECT road_id, hour(hour_ts)::INTEGER, avg(avg_speed), 0 FROM traffic_hourly_stats GROUP BY 1, 2
    UNION ALL
    SELECT l.neighbor, s.hour, avg(s.speed), min(s.hops) + 1
    FROM speeds s
    JOIN links l ON l.road_id = s.road_id
    WHERE NOT EXISTS (SELECT 1 FROM recurring.speeds k WHERE k.road_id = l.neighbor AND k.hour = s.hour)
    GROUP BY l.neighbor, s.hour)
SELECT * FROM (SELECT road_id, unnest(range(24))::INTEGER AS hour FROM roads)
LEFT JOIN speeds USING (road_id, hour)
