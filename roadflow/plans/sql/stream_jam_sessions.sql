WITH marked AS (
    SELECT *, (event_ts <= lag(event_ts) OVER (PARTITION BY road_id ORDER BY event_ts) + INTERVAL 900 SECOND)
              IS NOT TRUE AS starts
    FROM @timed(traffic_events) WHERE speed_kmh < 20)
SELECT road_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS readings,
       avg(speed_kmh) AS avg_speed
FROM (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY road_id ORDER BY event_ts) AS jam FROM marked)
GROUP BY road_id, jam
HAVING count(*) >= 3
