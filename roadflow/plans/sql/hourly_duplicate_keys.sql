SELECT road_id, hour_ts, count(*) AS copies,
       count(DISTINCT {speed: avg_speed, vehicles: vehicle_count, congestion: congestion_index}) AS versions
FROM curated_hourly
WHERE road_id IS NOT NULL AND hour_ts IS NOT NULL
GROUP BY road_id, hour_ts
HAVING count(*) > 1
