regexp_full_match($1, '.{10}T.*(Z|[+-]\d\d:\d\d)') AND @instant($1) IS NOT NULL
