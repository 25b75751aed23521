WITH judged AS (
    SELECT road_id, hour_ts, avg_speed, hour(hour_ts) AS hour, @day_type(hour_ts) AS day_type,
           median(avg_speed) OVER slot AS usual_speed
    FROM traffic_hourly_stats
    WINDOW slot AS (PARTITION BY road_id, hour(hour_ts), @day_type(hour_ts))
    QUALIFY count(*) OVER slot >= 8)
SELECT road_id, hour_ts, avg_speed, usual_speed, spread,
       (avg_speed - usual_speed) / (1.4826 * greatest(spread, 1)) AS score
FROM (SELECT *, median(abs(avg_speed - usual_speed)) OVER (PARTITION BY road_id, hour, day_type) AS spread
      FROM judged)
WHERE abs(score) > 3.5
