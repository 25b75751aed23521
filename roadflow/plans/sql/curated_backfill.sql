WITH curated AS (
    SELECT * FROM curated_hourly
    WHERE (hour_ts::DATE BETWEEN DATE '2025-03-31' AND DATE '2025-04-02') IS NOT TRUE
    UNION ALL
    SELECT * EXCLUDE (events) FROM @rollup(raw_events)
    WHERE hour_ts::DATE BETWEEN DATE '2025-03-31' AND DATE '2025-04-02')
SELECT hour_ts::DATE AS day, road_id, count(*) AS stat_rows,
       sum(coalesce(vehicle_count, 0))::BIGINT AS vehicle_count, @finite_mean(avg_speed) AS avg_speed
FROM curated
GROUP BY day, road_id
