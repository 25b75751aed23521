-- The hourly statistics of the events $1.
SELECT road_id, hour_ts, avg_speed, vehicle_count,
       vehicle_count / nullif(avg_speed + 1, 0) AS congestion_index, events
FROM (SELECT road_id, hour_ts, @finite_mean(speed_kmh) AS avg_speed,
             sum(coalesce(vehicle_count, 0))::BIGINT AS vehicle_count, count(*) AS events
      FROM @timed($1)
      GROUP BY road_id, hour_ts)
