WITH RECURSIVE dense AS MATERIALIZED (
    SELECT floor(longitude * 500)::INTEGER AS x, floor(latitude * 500)::INTEGER AS y,
           count(*) AS events, sum(speed_kmh) AS speed_sum
    FROM raw_events
    WHERE speed_kmh >= 0 AND speed_kmh < 20 AND @has_position()
    GROUP BY ALL
    HAVING count(*) >= 3),
reached AS (
    SELECT x, y, x AS cell_x, y AS cell_y FROM dense
    UNION
    SELECT r.x, r.y, d.x, d.y
    FROM reached r
    JOIN dense d ON d.x BETWEEN r.cell_x - 1 AND r.cell_x + 1 AND d.y BETWEEN r.cell_y - 1 AND r.cell_y + 1)
SELECT cell_x, cell_y, count(*) AS cells, sum(events)::BIGINT AS events, sum(speed_sum) / sum(events) AS avg_speed
FROM (SELECT * FROM reached QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY cell_x, cell_y) = 1)
JOIN dense USING (x, y)
GROUP BY cell_x, cell_y
