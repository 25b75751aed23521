SELECT * FROM @current_events()
