-- The curated rows that the statistics table takes, one per road and hour.
SELECT * FROM (SELECT road_id, hour_ts, avg_speed, coalesce(vehicle_count, 0) AS vehicle_count, congestion_index
               FROM curated_hourly)
WHERE road_id IN (SELECT road_id FROM roads) AND hour_ts IS NOT NULL AND vehicle_count >= 0
  AND isfinite(avg_speed) AND avg_speed >= 0 AND isfinite(congestion_index) AND congestion_index >= 0
QUALIFY row_number() OVER (PARTITION BY road_id, hour_ts
                           ORDER BY vehicle_count DESC, avg_speed DESC, congestion_index DESC) = 1
