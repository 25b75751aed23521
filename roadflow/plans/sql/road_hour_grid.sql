SELECT *, avg_speed IS NOT NULL AS measured
FROM (SELECT road_id,
             unnest((SELECT generate_series(max(hour_ts) - INTERVAL 72 HOUR, max(hour_ts), INTERVAL 1 HOUR)
                     FROM traffic_hourly_stats)) AS hour_ts
      FROM roads)
LEFT JOIN @stored() USING (road_id, hour_ts)
