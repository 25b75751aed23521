WITH punctual AS (
    SELECT * FROM raw_events WHERE @instant(ingest_ts) < date_trunc('hour', @instant(ts)) + INTERVAL 2 HOUR)
SELECT * FROM @rollup(punctual)
