WITH delays AS (
    SELECT source, event_ts::DATE AS day,
           date_diff('second', date_trunc('second', event_ts), date_trunc('second', @instant(ingest_ts))) AS delay
    FROM @timed(raw_events)),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY source, day ORDER BY delay) AS covered,
           count(*) OVER (PARTITION BY source, day) AS size
    FROM delays WHERE delay IS NOT NULL)
SELECT source, day, count(*) AS events, count(*) FILTER (WHERE delay < 0) AS early,
       count(*) FILTER (WHERE delay > 3600) AS over_hour,
       min(delay) FILTER (WHERE covered * 100 >= size * 50) AS delay_p50,
       min(delay) FILTER (WHERE covered * 100 >= size * 99) AS delay_p99, max(delay) AS delay_max
FROM ranked
GROUP BY source, day
