-- The UTC instant of the ISO 8601 text $1, or NULL.
CASE WHEN regexp_full_match($1,
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
        AND NOT starts_with($1, '0000')
     THEN try_cast(regexp_extract($1, '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP)
          - to_minutes(CASE WHEN regexp_matches($1, '[+-]\d\d:\d\d$')
                            THEN (CASE $1[-6] WHEN '-' THEN -1 ELSE 1 END)
                                 * (try_cast($1[-5:-4] AS INTEGER) * 60 + try_cast($1[-2:] AS INTEGER))
                            ELSE 0 END)
END
