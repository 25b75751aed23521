SELECT * FROM @day_types(raw_events)
