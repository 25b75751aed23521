SELECT *, false AS inserted FROM @stored()
UNION ALL
SELECT *, true FROM @loadable() ANTI JOIN traffic_hourly_stats USING (road_id, hour_ts)
