SELECT feed, field, count(*) AS messages, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT feed, received_at, unnest(list_distinct(json_keys(body))) AS field FROM @messages())
WHERE field NOT IN ('id', 'source', 'city', 'region', 'roadId', 'timestamp', 'speedKmh', 'vehicleCount',
                    'lat', 'lon', 'ingestTs')
GROUP BY feed, field
