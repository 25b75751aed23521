SELECT hour, @finite_mean(speed_kmh) AS avg_speed FROM raw_events GROUP BY hour ORDER BY hour NULLS FIRST
