WITH RECURSIVE congested AS (SELECT * FROM traffic_hourly_stats WHERE avg_speed < 20),
links AS MATERIALIZED @neighbors(),
ancestors AS (
    SELECT road_id, hour_ts, road_id AS origin_road, hour_ts AS origin_hour, 0 AS age_hours FROM congested
    UNION
    SELECT a.road_id, a.hour_ts, c.road_id, c.hour_ts, a.age_hours + 1
    FROM ancestors a
    JOIN links l ON l.road_id = a.origin_road
    JOIN congested c ON c.road_id = l.neighbor AND c.hour_ts = a.origin_hour - INTERVAL 1 HOUR)
SELECT * FROM ancestors
QUALIFY row_number() OVER (PARTITION BY road_id, hour_ts ORDER BY origin_hour, origin_road) = 1
