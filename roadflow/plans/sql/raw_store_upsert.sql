WITH incoming AS @current_events(),
store AS (
    SELECT dt, hour, region, speed_kmh, true AS is_new FROM incoming
    UNION ALL
    SELECT dt, hour, region, speed_kmh, false FROM @filed_events() ANTI JOIN incoming USING (event_id))
SELECT dt, hour, region, count(*) AS events, count(*) FILTER (WHERE is_new) AS from_feed,
       @finite_mean(speed_kmh) AS avg_speed
FROM store
GROUP BY ALL
