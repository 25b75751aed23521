WITH candidates AS (
    SELECT *, false AS fresh FROM @stored()
    UNION ALL
    SELECT * EXCLUDE (events), true FROM @rollup(traffic_events) SEMI JOIN roads USING (road_id))
SELECT * FROM candidates
WHERE fresh = (hour_ts BETWEEN (SELECT max(hour_ts) - INTERVAL 72 HOUR FROM traffic_hourly_stats)
                           AND (SELECT max(hour_ts) FROM traffic_hourly_stats))
