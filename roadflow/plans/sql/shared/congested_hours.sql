SELECT road_id, count(*) AS congested_hours
FROM (SELECT road_id FROM $1 GROUP BY road_id, dt, hour HAVING round(@finite_mean(speed_kmh), 6) < 20)
GROUP BY road_id
