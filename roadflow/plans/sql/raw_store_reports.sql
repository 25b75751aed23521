WITH store AS @filed_events()
SELECT 'speed_by_hour' AS report, hour AS label, @finite_mean(speed_kmh) AS avg_speed,
       NULL::DOUBLE AS avg_vehicle_count, NULL::BIGINT AS congested_hours
FROM store GROUP BY hour
UNION ALL
SELECT 'congested_hours', road_id, NULL, NULL, congested_hours FROM @congested_hours(store)
UNION ALL
SELECT 'day_type', day_type, avg_speed, avg_vehicle_count, NULL FROM @day_types(store)
