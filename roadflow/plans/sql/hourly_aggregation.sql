SELECT * EXCLUDE (events), road_id IN (SELECT road_id FROM roads) AS loaded FROM @rollup(traffic_events)
