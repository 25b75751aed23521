SELECT * FROM @rollup(traffic_events)
