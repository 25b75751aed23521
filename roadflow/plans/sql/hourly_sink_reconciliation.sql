WITH folder AS (SELECT *, 1 AS present FROM curated_hourly WHERE road_id IS NOT NULL AND hour_ts IS NOT NULL),
loaded AS (
    SELECT * FROM traffic_hourly_stats
    WHERE hour_ts BETWEEN (SELECT min(hour_ts) FROM folder) AND (SELECT max(hour_ts) FROM folder))
SELECT road_id, hour_ts,
       CASE WHEN count(present) = 0 THEN 'only_database'
            WHEN count(id) = 0 THEN 'only_folder'
            WHEN bool_and((f.vehicle_count = l.vehicle_count AND abs(f.avg_speed - l.avg_speed) <= 1e-6
                           AND abs(f.congestion_index - l.congestion_index) <= 1e-6) IS TRUE) THEN 'equal'
            ELSE 'different' END AS status,
       count(present) AS folder_rows
FROM folder f FULL JOIN loaded l USING (road_id, hour_ts)
GROUP BY road_id, hour_ts
