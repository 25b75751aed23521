SELECT floor(longitude * 100)::INTEGER AS cell_x, floor(latitude * 100)::INTEGER AS cell_y, hour,
       count(*) AS events, avg(speed_kmh) AS avg_speed, avg((speed_kmh < 20)::INTEGER) AS slow_share,
       count(DISTINCT road_id) AS roads
FROM raw_events
WHERE isfinite(speed_kmh) AND speed_kmh >= 0 AND @has_position()
GROUP BY ALL
