WITH runs AS (
    SELECT *, CASE WHEN row_number() OVER (ORDER BY id) <= count(*) OVER () // 2 THEN 1 ELSE 2 END AS run
    FROM traffic_events)
SELECT * EXCLUDE (events)
FROM @rollup(traffic_events)
JOIN (SELECT road_id, hour_ts, max(run) AS last_run FROM @timed(runs) GROUP BY ALL) USING (road_id, hour_ts)
