SELECT *, speed_p85 / nullif(speed_p05, 0) AS planning_index
FROM (SELECT road_id, count(*) AS readings, quantile_cont(speed_kmh, 0.05) AS speed_p05,
             quantile_cont(speed_kmh, 0.5) AS speed_p50, quantile_cont(speed_kmh, 0.85) AS speed_p85
      FROM traffic_events GROUP BY road_id)
