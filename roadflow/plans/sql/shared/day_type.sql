CASE WHEN isodow($1) >= 6 THEN 'weekend' ELSE 'weekday' END
