-- The usable road points of all FeatureCollections.
SELECT document_id, feature_index, road_id,
       try_cast(x AS DOUBLE) AS longitude, try_cast(y AS DOUBLE) AS latitude,
       CASE WHEN @is_json_number(speed) THEN try_cast(speed AS DOUBLE) END AS avg_speed,
       CASE WHEN @is_json_number(congestion) THEN try_cast(congestion AS DOUBLE) END AS congestion_index
FROM @features()
WHERE is_collection AND is_feature AND is_point AND is_pair AND road_id IS NOT NULL
