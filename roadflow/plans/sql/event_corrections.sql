WITH sent AS (
    SELECT event_id,
           unnest(['source', 'city', 'region', 'road_id', 'ts', 'speed_kmh', 'vehicle_count',
                   'latitude', 'longitude', 'ingest_ts']) AS field,
           unnest([source, city, region, road_id, ts, speed_kmh::VARCHAR, vehicle_count::VARCHAR,
                   latitude::VARCHAR, longitude::VARCHAR, ingest_ts]) AS value
    FROM raw_events WHERE event_id <> '')
SELECT field, count(*) AS resent, count(*) FILTER (WHERE versions > 1) AS changed
FROM (SELECT field, count(DISTINCT [value]) AS versions FROM sent GROUP BY event_id, field HAVING count(*) > 1)
GROUP BY field
