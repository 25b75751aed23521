SELECT city, region, time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(back) AS window_start,
       count(*) AS events, avg(speed_kmh) AS avg_speed, count(*) FILTER (WHERE speed_kmh < 20) AS slow_events
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM @timed(raw_events))
WHERE isfinite(speed_kmh) AND speed_kmh >= 0
GROUP BY ALL
