WITH incoming AS @loadable(), earlier AS @stored()
SELECT i.*, CASE WHEN e.road_id IS NULL THEN 'inserted'
                 WHEN i.avg_speed = e.avg_speed AND i.vehicle_count = e.vehicle_count
                      AND i.congestion_index = e.congestion_index THEN 'unchanged'
                 ELSE 'updated' END AS action
FROM incoming i LEFT JOIN earlier e ON i.road_id = e.road_id AND i.hour_ts = e.hour_ts
UNION ALL
SELECT *, 'unchanged' FROM earlier ANTI JOIN incoming USING (road_id, hour_ts)
