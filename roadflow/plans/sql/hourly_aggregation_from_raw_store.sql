SELECT * EXCLUDE (events) FROM @rollup(raw_events)
