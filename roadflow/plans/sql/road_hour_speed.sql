SELECT road_id, dt, hour, @finite_mean(speed_kmh) AS avg_speed, count(*) AS events
FROM raw_events
WHERE dt BETWEEN '2025-03-31' AND '2025-04-04'
GROUP BY ALL
