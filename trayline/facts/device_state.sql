-- The health states of live kiosks in service.
SELECT locationid, deviceid, readingtime AS lasteventtime,
    coalesce(map {'Ok': 'Up', 'Dormant': 'Caution', 'Unknown': 'Down'}[readingvalue], 'PartialUp') AS device_status,
    statuschangetime,
    ((greatest(epoch_us(readingtime) - epoch_us(statuschangetime), 0) + 30000) // 60000 * 0.001)::decimal(16,3)
        AS duration_minutes,
    strftime(readingtime, '%Y%m%d%H')::int AS dateid, statusmessage
FROM device_readings JOIN live_kiosks USING (locationid, deviceid)
WHERE readingname = 'health' AND readingtime IS NOT NULL AND deviceid <> 'no-serial'
    AND devicestate NOT IN ('New', 'Deleted')
QUALIFY row_number() OVER (
    PARTITION BY locationid, deviceid, readingtime ORDER BY statuschangetime DESC, readingid DESC) = 1
