WITH holes AS (
    SELECT *, (epoch_us(lead(hour_ts) OVER series) - epoch_us(hour_ts)) / 3.6e9 AS apart,
           lead(avg_speed) OVER series AS next_speed, lead(vehicle_count) OVER series AS next_count
    FROM traffic_hourly_stats
    WINDOW series AS (PARTITION BY road_id ORDER BY hour_ts))
SELECT road_id, hour_ts, avg_speed, vehicle_count::DOUBLE AS vehicle_count, false AS filled FROM holes
UNION ALL
SELECT road_id, hour_ts + to_hours(step), avg_speed + (next_speed - avg_speed) * step / apart,
       vehicle_count + (next_count - vehicle_count) * step / apart, true
FROM (SELECT *, unnest(range(1, 6)) AS step FROM holes WHERE apart <= 6)
WHERE step < apart
