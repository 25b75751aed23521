-- The text $1 as JSON if it is an object, else NULL.
CASE WHEN json_type(try_cast($1 AS JSON)) = 'OBJECT' THEN try_cast($1 AS JSON) END
