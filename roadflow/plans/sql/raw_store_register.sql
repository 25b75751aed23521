SELECT dt, hour, region, count(*) AS events, count(DISTINCT road_id) AS roads, count(speed_kmh) AS speeds
FROM @filed_events()
GROUP BY ALL
