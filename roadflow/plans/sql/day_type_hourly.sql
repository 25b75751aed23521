SELECT @day_type(hour_ts) AS day_type, avg(avg_speed) AS avg_speed, avg(vehicle_count) AS avg_vehicle_count
FROM traffic_hourly_stats GROUP BY ALL
