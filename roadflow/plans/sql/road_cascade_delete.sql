SELECT road_id, removed, count(id) AS stats_before, count(id) FILTER (WHERE NOT removed) AS stats_after
FROM (SELECT road_id, (road_id IN (SELECT road_id FROM road_removals)) IS TRUE AS removed FROM roads)
LEFT JOIN traffic_hourly_stats USING (road_id)
GROUP BY road_id, removed
