SELECT CASE grouping(city, region, dt) WHEN 0 THEN 'day' WHEN 1 THEN 'region' WHEN 3 THEN 'city' ELSE 'total'
       END AS level,
       city, region, dt, count(*) AS events, count(DISTINCT road_id) AS roads,
       @finite_mean(speed_kmh) AS avg_speed, coalesce(sum(vehicle_count), 0)::BIGINT AS vehicle_count
FROM raw_events
GROUP BY ROLLUP (city, region, dt)
HAVING count(*) > 0
