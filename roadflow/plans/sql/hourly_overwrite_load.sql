SELECT * FROM @loadable()
