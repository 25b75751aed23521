WITH curated AS (
    SELECT c.*, s.id IS NOT NULL AS is_stored, r.road_id IS NOT NULL AS is_known,
           count(c.hour_ts) FILTER (WHERE c.road_id IS NOT NULL)
               OVER (PARTITION BY c.road_id, c.hour_ts) AS copies
    FROM curated_hourly c
    LEFT JOIN traffic_hourly_stats s ON s.road_id = c.road_id AND s.hour_ts = c.hour_ts
    LEFT JOIN roads r ON r.road_id = c.road_id),
counts AS (
    SELECT count(*) AS checked,
           count(*) FILTER (WHERE road_id IS NULL OR hour_ts IS NULL OR avg_speed IS NULL
                               OR vehicle_count IS NULL OR congestion_index IS NULL) AS not_null,
           count(*) FILTER (WHERE avg_speed < 0 OR NOT isfinite(avg_speed)) AS speed_range,
           count(*) FILTER (WHERE vehicle_count < 0) AS count_range,
           count(*) FILTER (WHERE congestion_index < 0 OR NOT isfinite(congestion_index)) AS index_range,
           count(*) FILTER (WHERE road_id IS NOT NULL AND NOT is_known) AS known_road,
           count(*) FILTER (WHERE copies > 1) AS unique_key,
           count(*) FILTER (WHERE is_stored) AS new_key
    FROM curated)
SELECT rule, checked, failed
FROM counts
UNPIVOT (failed FOR rule IN (not_null, speed_range, count_range, index_range, known_road, unique_key, new_key))
