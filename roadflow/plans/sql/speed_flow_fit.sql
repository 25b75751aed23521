SELECT road_id, count(*) AS hours, regr_intercept(avg_speed, vehicle_count) AS free_speed,
       regr_slope(avg_speed, vehicle_count) AS slope,
       CASE WHEN min(avg_speed) < max(avg_speed) THEN regr_r2(avg_speed, vehicle_count) END AS r2
FROM traffic_hourly_stats
GROUP BY road_id
HAVING count(*) >= 24 AND min(vehicle_count) < max(vehicle_count)
