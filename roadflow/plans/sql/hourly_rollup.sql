SELECT * EXCLUDE (events) FROM @rollup(traffic_events)
