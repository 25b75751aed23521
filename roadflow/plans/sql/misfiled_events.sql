SELECT dt, hour, true_dt, true_hour, count(*) AS events
FROM (SELECT dt, hour, strftime(@instant(ts), '%Y-%m-%d') AS true_dt, strftime(@instant(ts), '%H') AS true_hour
      FROM raw_events)
WHERE dt IS DISTINCT FROM true_dt OR hour IS DISTINCT FROM true_hour
GROUP BY ALL
