-- The greatest CPU and memory reading of each device and hour.
SELECT locationid, deviceid, readingname, date_trunc('hour', readingtime) AS hour_start,
    try_cast(readingvalue AS decimal(10,5)) AS peak_value, readingtime AS peak_time
FROM device_readings
WHERE readingname IN ('cpu', 'memory') AND readingtime IS NOT NULL AND deviceid <> 'no-serial'
    AND regexp_full_match(readingvalue, '[0-9]{1,5}(\.[0-9]{1,5})?')
QUALIFY row_number() OVER (
    PARTITION BY locationid, deviceid, readingname, hour_start ORDER BY peak_value DESC, readingtime DESC) = 1
