SELECT * FROM @road_points()
