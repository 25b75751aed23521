SELECT document_id, feature_index, road_id,
       CASE WHEN b.name IS NULL THEN 'unknown_road' ELSE 'moved' END AS problem,
       CASE WHEN b.name IS NOT NULL THEN @distance_m() END AS distance_m
FROM @imported_features() a LEFT JOIN roads b USING (road_id)
WHERE b.name IS NULL OR @distance_m() > 100
