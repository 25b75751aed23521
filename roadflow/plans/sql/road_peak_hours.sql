SELECT road_id, day_type, count(*)::INTEGER AS hours_seen,
       first(hour ORDER BY round(vehicles, 9) DESC, hour) AS busiest_hour,
       first(vehicles ORDER BY round(vehicles, 9) DESC, hour) AS peak_vehicles,
       first(hour ORDER BY round(speed, 9), hour) AS slowest_hour,
       first(speed ORDER BY round(speed, 9), hour) AS lowest_speed
FROM (SELECT road_id, @day_type(hour_ts) AS day_type, hour(hour_ts)::INTEGER AS hour,
             avg(vehicle_count) AS vehicles, avg(avg_speed) AS speed
      FROM traffic_hourly_stats GROUP BY ALL)
GROUP BY road_id, day_type
