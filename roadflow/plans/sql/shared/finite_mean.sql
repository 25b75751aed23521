avg($1) FILTER (WHERE isfinite($1))
