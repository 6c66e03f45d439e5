-- The time zone of each location that has a usable one.
SELECT id AS locationid, timezone AS tz FROM current_units
WHERE timezone IN (SELECT name FROM pg_timezone_names())
