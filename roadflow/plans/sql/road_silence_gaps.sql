SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (SELECT road_id, source, lag(event_ts) OVER (PARTITION BY road_id, source ORDER BY event_ts) AS gap_start,
             event_ts AS gap_end
      FROM @timed(raw_events)
      WHERE road_id IS NOT NULL AND source IS NOT NULL)
WHERE gap_end > gap_start + INTERVAL 1 HOUR
