SELECT event_id, source, city, region, road_id, ts, speed_kmh, vehicle_count, latitude, longitude, ingest_ts,
       count(*) OVER (PARTITION BY event_id) AS deliveries
FROM raw_events
WHERE event_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY @instant(ingest_ts) DESC, ts DESC, speed_kmh DESC, vehicle_count DESC, road_id DESC, source DESC,
             city DESC, region DESC, latitude DESC, longitude DESC, ingest_ts DESC) = 1
