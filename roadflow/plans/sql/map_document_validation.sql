WITH failures AS (
    SELECT document_id, -1 AS feature_index, unnest([
        CASE WHEN root IS NULL THEN 'root' END,
        CASE WHEN root IS NOT NULL AND (root ->> '$.type') IS DISTINCT FROM 'FeatureCollection'
             THEN 'root_type' END,
        CASE WHEN root IS NOT NULL AND json_type(root, '$.features') IS DISTINCT FROM 'ARRAY'
             THEN 'features' END]) AS rule
    FROM (SELECT document_id, @json_object(body) AS root FROM map_documents)
    UNION ALL
    SELECT document_id, feature_index, unnest([
        CASE WHEN NOT is_object THEN 'feature' END,
        CASE WHEN is_object AND NOT is_feature THEN 'feature_type' END,
        CASE WHEN is_object AND NOT is_point THEN 'geometry' END,
        CASE WHEN is_point AND NOT is_pair THEN 'coordinates' END,
        CASE WHEN is_object AND NOT has_properties THEN 'properties' END,
        CASE WHEN has_properties AND road_id IS NULL THEN 'road_id' END,
        CASE WHEN json_type(speed) <> 'NULL' AND NOT @is_json_number(speed) THEN 'avg_speed' END,
        CASE WHEN json_type(congestion) <> 'NULL' AND NOT @is_json_number(congestion)
             THEN 'congestion_index' END])
    FROM @features())
SELECT * FROM failures WHERE rule IS NOT NULL
