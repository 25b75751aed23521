SELECT dt, hour, region, count(*) FILTER (WHERE expired IS NOT TRUE) AS live_rows,
       count(*) FILTER (WHERE expired) AS archived_rows, @finite_mean(speed_kmh) AS avg_speed
FROM (SELECT *, length(dt) = 10 AND try_cast(dt AS DATE)::VARCHAR = dt AND dt < '2025-04-03' AS expired
      FROM @filed_events())
GROUP BY ALL
