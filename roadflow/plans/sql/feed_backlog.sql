WITH compared AS (
    SELECT dt, source,
           EXISTS (SELECT 1 FROM raw_events r WHERE r.event_id = f.event_id) AS is_stored,
           EXISTS (SELECT 1 FROM raw_events r
                   WHERE r.event_id = f.event_id AND r.road_id = f.road_id AND r.ts = f.ts
                     AND r.speed_kmh = f.speed_kmh AND r.vehicle_count IS NOT DISTINCT FROM f.vehicle_count)
           AS is_current
    FROM @current_events() f)
SELECT dt, source, count(*) AS events, count(*) FILTER (WHERE NOT is_stored) AS missing,
       count(*) FILTER (WHERE is_stored AND NOT is_current) AS outdated
FROM compared
GROUP BY dt, source
