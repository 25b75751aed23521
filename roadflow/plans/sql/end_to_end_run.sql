WITH hourly AS (
    SELECT * FROM @stored()
    UNION ALL
    SELECT * EXCLUDE (events)
    FROM @rollup(traffic_events) SEMI JOIN roads USING (road_id)
    ANTI JOIN traffic_hourly_stats USING (road_id, hour_ts))
SELECT 'speed_by_hour' AS report, hour(hour_ts)::VARCHAR AS label, avg(avg_speed) AS avg_speed,
       NULL::DOUBLE AS avg_vehicle_count, NULL::DOUBLE AS avg_congestion
FROM hourly GROUP BY label
UNION ALL
(SELECT 'top_congested', road_id, NULL, NULL, avg(congestion_index)
 FROM hourly GROUP BY road_id ORDER BY round(avg(congestion_index), 9) DESC, road_id LIMIT 10)
UNION ALL
SELECT 'day_type', @day_type(hour_ts) AS label, avg(avg_speed), avg(vehicle_count), NULL
FROM hourly GROUP BY label
