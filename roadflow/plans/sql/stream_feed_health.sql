SELECT *, junk * 2 > messages AS failing
FROM (SELECT feed, time_bucket(INTERVAL 15 MINUTE, received_at) AS window_start, count(*) AS messages,
             count(*) - count(event_id) AS junk
      FROM @messages() GROUP BY ALL)
