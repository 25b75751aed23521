SELECT road_id, hour_ts, avg_speed, vehicle_count::BIGINT AS vehicle_count, congestion_index
FROM traffic_hourly_stats
