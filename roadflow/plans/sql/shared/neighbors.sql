-- All ordered pairs of roads at most 1 km apart, each road with itself included.
SELECT a.road_id, b.road_id AS neighbor
FROM roads a JOIN roads b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
WHERE @distance_m() <= 1000
