SELECT road_id, avg(congestion_index) AS avg_congestion
FROM traffic_hourly_stats GROUP BY road_id ORDER BY round(avg(congestion_index), 9) DESC, road_id LIMIT 10
