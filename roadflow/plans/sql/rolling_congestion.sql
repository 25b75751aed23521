SELECT a.road_id, a.hour_ts, count(*) AS hours_seen, avg(b.avg_speed) AS speed_24h,
       sum(b.vehicle_count)::BIGINT AS vehicles_24h,
       sum(b.vehicle_count) / (avg(b.avg_speed) + 1) AS congestion_24h
FROM traffic_hourly_stats a
JOIN traffic_hourly_stats b
  ON b.road_id = a.road_id AND b.hour_ts > a.hour_ts - INTERVAL 24 HOUR AND b.hour_ts <= a.hour_ts
GROUP BY a.road_id, a.hour_ts
