WITH usable AS (SELECT * FROM @current_events() WHERE speed_kmh >= 0)
SELECT road_id, longitude, latitude, avg(avg_speed) AS avg_speed, avg(congestion_index) AS congestion_index
FROM @rollup(usable) JOIN roads USING (road_id)
GROUP BY ALL
