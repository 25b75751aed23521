WITH road_offers AS (
    SELECT road_id, NULL::TIMESTAMP AS hour_ts, road_id IN (SELECT road_id FROM roads) AS taken,
           CASE WHEN road_id IS NULL OR name IS NULL OR latitude IS NULL OR longitude IS NULL THEN 'not_null'
                WHEN length(road_id) > 64 OR length(name) > 255 THEN 'length'
                WHEN NOT (isfinite(latitude) AND isfinite(longitude)) THEN 'check' END AS breach
    FROM road_imports),
register AS (SELECT road_id FROM roads UNION SELECT road_id FROM road_offers WHERE breach IS NULL),
stat_offers AS (
    SELECT road_id, hour_ts, id IS NOT NULL AS taken,
           CASE WHEN road_id IS NULL OR hour_ts IS NULL OR avg_speed IS NULL OR vehicle_count IS NULL
                     OR congestion_index IS NULL THEN 'not_null'
                WHEN length(road_id) > 64 THEN 'length'
                WHEN NOT (isfinite(avg_speed) AND isfinite(congestion_index))
                     OR least(avg_speed, vehicle_count, congestion_index) < 0 THEN 'check'
                WHEN road_id NOT IN (SELECT road_id FROM register) THEN 'foreign_key' END AS breach
    FROM curated_hourly LEFT JOIN (SELECT id, road_id, hour_ts FROM traffic_hourly_stats) USING (road_id, hour_ts)),
outcomes AS (
    SELECT target,
           coalesce(breach, IF(taken OR row_number() OVER (PARTITION BY target, road_id, hour_ts, breach) > 1,
                               'unique', 'stored')) AS outcome
    FROM (SELECT 'roads' AS target, * FROM road_offers UNION ALL SELECT 'stats', * FROM stat_offers)
    UNION ALL
    SELECT 'events',
           CASE WHEN road_id IS NULL OR ts IS NULL OR speed_kmh IS NULL THEN 'not_null'
                WHEN length(road_id) > 64 OR length(ts) > 32 THEN 'length'
                WHEN NOT isfinite(speed_kmh) OR speed_kmh < 0 OR vehicle_count < 0 THEN 'check'
                ELSE 'stored' END
    FROM raw_events),
sizes AS (
    SELECT 'roads' AS target, count(*) AS rows_before FROM roads
    UNION ALL SELECT 'events', count(*) FROM traffic_events
    UNION ALL SELECT 'stats', count(*) FROM traffic_hourly_stats)
SELECT target, outcome, offered,
       (rows_before + sum(IF(outcome = 'stored', offered, 0)) OVER (PARTITION BY target))::BIGINT AS table_rows
FROM (SELECT target, outcome, count(*) AS offered FROM outcomes GROUP BY ALL) JOIN sizes USING (target)
