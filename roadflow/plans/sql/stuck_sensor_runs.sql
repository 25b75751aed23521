SELECT first(id ORDER BY event_ts, id) AS first_id, road_id, speed_kmh,
       min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS readings
FROM (SELECT *, row_number() OVER (PARTITION BY road_id ORDER BY event_ts, id)
                - row_number() OVER (PARTITION BY road_id, speed_kmh ORDER BY event_ts, id) AS run
      FROM @timed(traffic_events))
GROUP BY road_id, speed_kmh, run
HAVING count(*) >= 10 AND speed_kmh > 0
