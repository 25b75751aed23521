-- The newest valid version of every event in the feeds, with its folder.
SELECT event_id, source, city, lower(trim(region, ' ')) AS region, road_id, ts, speed_kmh, vehicle_count,
       latitude, longitude, ingest_ts,
       strftime(@instant(ts), '%Y-%m-%d') AS dt, strftime(@instant(ts), '%H') AS hour
FROM @messages()
WHERE message_id NOT IN (SELECT message_id FROM @message_problems())
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY @instant(ingest_ts) DESC, message_id DESC) = 1
