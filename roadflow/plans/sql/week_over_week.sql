SELECT a.road_id, a.hour_ts::DATE AS day, count(*) AS paired_hours,
       avg(a.avg_speed) AS avg_speed, avg(b.avg_speed) AS previous_speed,
       sum(a.vehicle_count)::BIGINT AS vehicle_count, sum(b.vehicle_count)::BIGINT AS previous_vehicles,
       sum(a.vehicle_count) / nullif(sum(b.vehicle_count), 0) AS volume_ratio
FROM traffic_hourly_stats a
JOIN traffic_hourly_stats b ON b.road_id = a.road_id AND b.hour_ts = a.hour_ts - INTERVAL 168 HOUR
GROUP BY ALL
