-- The rows of $1 that have a readable time, with its instant and its hour.
SELECT *, date_trunc('hour', event_ts) AS hour_ts
FROM (SELECT *, @instant(ts) AS event_ts FROM $1)
WHERE event_ts IS NOT NULL
