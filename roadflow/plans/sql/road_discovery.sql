SELECT *, (SELECT min(r.road_id) FROM roads r
           WHERE lower(trim(r.road_id, ' ')) = lower(trim(found.road_id, ' '))) AS same_as
FROM (SELECT road_id, count(*) AS events,
             median(latitude) FILTER (WHERE @has_position()) AS latitude,
             median(longitude) FILTER (WHERE @has_position()) AS longitude
      FROM raw_events ANTI JOIN roads USING (road_id)
      WHERE road_id <> ''
      GROUP BY road_id) found
