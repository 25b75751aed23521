-- The raw events as they come back from folders, in which empty text and NULL are the same.
SELECT * REPLACE (nullif(dt, '') AS dt, nullif(hour, '') AS hour, nullif(region, '') AS region) FROM raw_events
