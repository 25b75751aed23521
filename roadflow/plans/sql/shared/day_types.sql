SELECT @day_type(written) AS day_type, @finite_mean(speed_kmh) AS avg_speed,
       avg(vehicle_count) AS avg_vehicle_count
FROM (SELECT *, try_cast(regexp_extract(ts, '^\d{4}-\d\d-\d\d') AS DATE) AS written FROM $1)
GROUP BY ALL
