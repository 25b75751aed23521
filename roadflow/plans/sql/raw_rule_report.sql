SELECT source, rule, count(*) AS checked, count(*) FILTER (WHERE NOT ok) AS failed
FROM (SELECT source, unnest([
        {rule: 'required', ok: event_id IS NOT NULL AND source IS NOT NULL AND city IS NOT NULL
            AND region IS NOT NULL AND road_id IS NOT NULL AND ts IS NOT NULL AND speed_kmh IS NOT NULL
            AND latitude IS NOT NULL AND longitude IS NOT NULL AND ingest_ts IS NOT NULL},
        {rule: 'uuid', ok: @is_uuid(event_id)},
        {rule: 'source', ok: source IN ('api', 'sensor', 'gps')},
        {rule: 'not_empty', ok: city <> '' AND region <> '' AND road_id <> ''},
        {rule: 'date_time',
         ok: (ts IS NULL OR @is_rfc_3339(ts)) AND (ingest_ts IS NULL OR @is_rfc_3339(ingest_ts))},
        {rule: 'speed_finite', ok: isfinite(speed_kmh)},
        {rule: 'speed_sign', ok: NOT speed_kmh < 0},
        {rule: 'count_sign', ok: vehicle_count >= 0},
        {rule: 'latitude', ok: abs(latitude) <= 90},
        {rule: 'longitude', ok: abs(longitude) <= 180}], recursive := true)
      FROM raw_events)
GROUP BY source, rule
