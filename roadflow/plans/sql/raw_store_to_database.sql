WITH days AS (SELECT unnest(generate_series(DATE '2025-03-30', DATE '2025-04-05', INTERVAL 1 DAY))::DATE AS day),
filed AS (SELECT * FROM raw_events WHERE dt IN (SELECT day::VARCHAR FROM days))
SELECT hourly.* EXCLUDE (events),
       CASE WHEN (road_id IN (SELECT road_id FROM roads) AND hourly.avg_speed >= 0 AND hourly.vehicle_count >= 0
                  AND hourly.congestion_index >= 0) IS NOT TRUE THEN 'refused'
            WHEN id IS NULL THEN 'inserted'
            ELSE 'present' END AS outcome
FROM @rollup(filed) AS hourly LEFT JOIN traffic_hourly_stats USING (road_id, hour_ts)
WHERE hour_ts::DATE IN (SELECT day FROM days)
