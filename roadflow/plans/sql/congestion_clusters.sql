WITH RECURSIVE congested AS (SELECT * FROM traffic_hourly_stats WHERE avg_speed < 20),
links AS MATERIALIZED @neighbors(),
reached AS (
    SELECT hour_ts, road_id, road_id AS member, vehicle_count FROM congested
    UNION
    SELECT r.hour_ts, r.road_id, c.road_id, c.vehicle_count
    FROM reached r
    JOIN links l ON l.road_id = r.member
    JOIN congested c ON c.road_id = l.neighbor AND c.hour_ts = r.hour_ts)
SELECT hour_ts, road_id, min(member) AS cluster_id, count(*) AS cluster_roads,
       sum(vehicle_count)::BIGINT AS cluster_vehicles
FROM reached
GROUP BY hour_ts, road_id
