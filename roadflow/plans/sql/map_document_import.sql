SELECT * FROM @imported_features()
