SELECT road_id, (count(id) OVER (PARTITION BY road_id ORDER BY hour_ts))::INTEGER AS position, name,
       (count(id) OVER (PARTITION BY road_id))::INTEGER AS stat_count,
       hour_ts, avg_speed, vehicle_count::BIGINT AS vehicle_count, congestion_index
FROM roads LEFT JOIN traffic_hourly_stats USING (road_id)
