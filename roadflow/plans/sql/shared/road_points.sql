-- Every road that has statistics, with its position and their means.
SELECT road_id, longitude, latitude, avg(avg_speed) AS avg_speed, avg(congestion_index) AS congestion_index
FROM roads JOIN traffic_hourly_stats USING (road_id)
GROUP BY ALL
