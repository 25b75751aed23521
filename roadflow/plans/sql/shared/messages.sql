-- Every feed message with its parsed body and the canonical event's columns.
SELECT *, @number(speed_text) AS speed_kmh, @number(latitude_text) AS latitude,
       @number(longitude_text) AS longitude,
       CASE WHEN @number(count_text) % 1 = 0 THEN try_cast(@number(count_text) AS INTEGER) END AS vehicle_count
FROM (SELECT *, body ->> 'id' AS event_id, body ->> 'source' AS source, body ->> 'city' AS city,
             body ->> 'region' AS region, body ->> 'roadId' AS road_id, body ->> 'timestamp' AS ts,
             body ->> 'speedKmh' AS speed_text, body ->> 'vehicleCount' AS count_text,
             body ->> 'lat' AS latitude_text, body ->> 'lon' AS longitude_text,
             body ->> 'ingestTs' AS ingest_ts
      FROM (SELECT message_id, feed, received_at, @json_object(payload) AS body FROM feed_messages))
