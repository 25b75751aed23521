SELECT hour_ts::DATE AS day, road_id,
       floor(longitude * 10)::INTEGER AS tile_x, floor(latitude * 10)::INTEGER AS tile_y,
       longitude, latitude, avg(avg_speed) AS avg_speed, avg(congestion_index) AS congestion_index
FROM roads JOIN traffic_hourly_stats USING (road_id)
GROUP BY ALL
