WITH messages AS @messages(),
checks AS (
    SELECT message_id, feed, unnest([
        {field: 'id', sent: event_id, ok: @is_uuid(event_id)},
        {field: 'source', sent: source, ok: source IN ('api', 'sensor', 'gps')},
        {field: 'city', sent: city, ok: city <> ''},
        {field: 'region', sent: region, ok: trim(region, ' ') <> ''},
        {field: 'roadId', sent: road_id, ok: road_id <> ''},
        {field: 'timestamp', sent: ts, ok: @is_rfc_3339(ts)},
        {field: 'speedKmh', sent: speed_text, ok: speed_kmh IS NOT NULL},
        {field: 'vehicleCount', sent: count_text, ok: count_text IS NULL OR vehicle_count >= 0},
        {field: 'lat', sent: latitude_text, ok: abs(latitude) <= 90},
        {field: 'lon', sent: longitude_text, ok: abs(longitude) <= 180},
        {field: 'ingestTs', sent: ingest_ts, ok: @is_rfc_3339(ingest_ts)}], recursive := true)
    FROM messages WHERE body IS NOT NULL)
SELECT message_id, field, feed, CASE WHEN sent IS NULL THEN 'missing' ELSE 'invalid' END AS problem
FROM checks WHERE ok IS NOT TRUE
UNION ALL
SELECT message_id, 'payload', feed, 'invalid' FROM messages WHERE body IS NULL
