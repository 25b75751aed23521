SELECT road_id, 'unknown_road' AS problem, count(*) AS stat_rows,
       min(hour_ts) AS first_hour, max(hour_ts) AS last_hour
FROM curated_hourly ANTI JOIN roads USING (road_id)
WHERE road_id IS NOT NULL
GROUP BY road_id
UNION ALL
SELECT road_id, 'no_statistics', 0, NULL, NULL FROM roads ANTI JOIN curated_hourly USING (road_id)
