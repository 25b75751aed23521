SELECT hour(hour_ts)::INTEGER AS hour, avg(avg_speed) AS avg_speed
FROM traffic_hourly_stats GROUP BY ALL ORDER BY hour
