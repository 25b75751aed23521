WITH marked AS (
    SELECT *, (lag(hour_ts) OVER (PARTITION BY road_id ORDER BY hour_ts) = hour_ts - INTERVAL 1 HOUR)
              IS NOT TRUE AS starts
    FROM traffic_hourly_stats WHERE avg_speed < 20)
SELECT road_id, min(hour_ts) AS start_hour, max(hour_ts) AS end_hour, count(*) AS hours,
       min(avg_speed) AS min_speed, sum(vehicle_count)::BIGINT AS vehicle_count,
       max(congestion_index) AS max_congestion
FROM (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY road_id ORDER BY hour_ts) AS episode FROM marked)
GROUP BY road_id, episode
