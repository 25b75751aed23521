SELECT * EXCLUDE (events),
       road_id IN (SELECT road_id FROM road_imports
                   WHERE length(road_id) <= 64 AND length(name) <= 255
                     AND isfinite(latitude) AND isfinite(longitude)) AS released
FROM @rollup(traffic_events) ANTI JOIN roads USING (road_id)
