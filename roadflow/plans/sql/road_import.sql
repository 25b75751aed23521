SELECT *, false AS inserted FROM roads
UNION ALL
SELECT *, true FROM road_imports ANTI JOIN roads USING (road_id)
WHERE length(road_id) <= 64 AND length(name) <= 255 AND isfinite(latitude) AND isfinite(longitude)
QUALIFY row_number() OVER (PARTITION BY road_id ORDER BY name, latitude, longitude) = 1
