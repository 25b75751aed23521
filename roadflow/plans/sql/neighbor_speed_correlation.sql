SELECT a.road_id AS road_a, b.road_id AS road_b, count(*) AS shared_hours,
       CASE WHEN min(a.avg_speed) < max(a.avg_speed) AND min(b.avg_speed) < max(b.avg_speed)
            THEN corr(a.avg_speed, b.avg_speed) END AS correlation,
       count(*) FILTER (WHERE a.avg_speed < 20 AND b.avg_speed < 20) AS both_congested
FROM @neighbors() n
JOIN traffic_hourly_stats a ON a.road_id = n.road_id
JOIN traffic_hourly_stats b ON b.road_id = n.neighbor AND b.hour_ts = a.hour_ts
WHERE n.road_id < n.neighbor
GROUP BY a.road_id, b.road_id
HAVING count(*) >= 24
