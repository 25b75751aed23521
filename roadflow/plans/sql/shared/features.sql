-- Every element of every document's feature list, with the members that the map's rules look at.
SELECT *, @is_json_number(x) AND @is_json_number(y) AND json_array_length(coordinates) = 2 AS is_pair
FROM (SELECT document_id, is_collection, feature_index,
             coalesce(json_type(element) = 'OBJECT', false) AS is_object,
             coalesce((element ->> '$.type') = 'Feature', false) AS is_feature,
             coalesce((element ->> '$.geometry.type') = 'Point', false) AS is_point,
             coalesce(json_type(element, '$.properties') = 'OBJECT', false) AS has_properties,
             element -> '$.geometry.coordinates' AS coordinates,
             element -> '$.geometry.coordinates[0]' AS x,
             element -> '$.geometry.coordinates[1]' AS y,
             CASE WHEN json_type(element, '$.properties.road_id') = 'VARCHAR'
                  THEN element ->> '$.properties.road_id' END AS road_id,
             element -> '$.properties.avg_speed' AS speed,
             element -> '$.properties.congestion_index' AS congestion
      FROM (SELECT document_id, is_collection, unnest(elements) AS element,
                   (generate_subscripts(elements, 1) - 1)::INTEGER AS feature_index
            FROM (SELECT document_id, (root ->> '$.type') = 'FeatureCollection' AS is_collection,
                         json_extract(root, '$.features[*]') AS elements
                  FROM (SELECT document_id, @json_object(body) AS root FROM map_documents))))
