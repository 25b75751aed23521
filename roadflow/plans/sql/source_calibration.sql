WITH means AS (
    SELECT region, road_id, hour_ts, source, avg(speed_kmh) AS speed
    FROM @timed(raw_events) WHERE isfinite(speed_kmh) AND speed_kmh >= 0 GROUP BY ALL),
points AS (
    SELECT region, a.source, a.speed AS x, b.speed AS y
    FROM means a JOIN means b USING (region, road_id, hour_ts)
    WHERE a.source IN ('api', 'gps') AND b.source = 'sensor'),
lines AS (
    SELECT region, source, count(*) AS pairs,
           CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
           CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope
    FROM points GROUP BY region, source HAVING count(*) >= 10)
SELECT region, source, pairs, intercept, slope, sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse
FROM lines JOIN points USING (region, source)
GROUP BY ALL
