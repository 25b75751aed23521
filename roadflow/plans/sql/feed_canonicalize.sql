SELECT message_id, feed, body IS NOT NULL AS is_object, event_id, source, city, region, road_id, ts,
       speed_kmh, vehicle_count, latitude, longitude, ingest_ts
FROM @messages()
