WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY day ORDER BY round(avg_congestion, 9) DESC, road_id))::INTEGER
              AS day_rank
    FROM (SELECT hour_ts::DATE AS day, road_id, avg(congestion_index) AS avg_congestion
          FROM traffic_hourly_stats GROUP BY ALL))
SELECT t.day, t.road_id, r.name, t.avg_congestion, t.day_rank, y.day_rank AS previous_rank
FROM ranked t
LEFT JOIN ranked y ON y.road_id = t.road_id AND y.day = t.day - 1
LEFT JOIN roads r ON r.road_id = t.road_id
WHERE t.day_rank <= 10
