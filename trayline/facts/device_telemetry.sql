-- The hourly peaks of live kiosks, as fractions.
WITH scaled AS (
    SELECT *, if(peak_value > 1, round(peak_value * 0.01, 5),
        if(deviceid LIKE 'ksk-%', peak_value, NULL))::decimal(10,5)
        AS fraction
    FROM hourly_peaks SEMI JOIN live_kiosks USING (locationid, deviceid)
)
SELECT locationid, deviceid, strftime(hour_start, '%Y%m%d%H')::int AS dateid,
    max(fraction) FILTER (readingname = 'cpu') AS cpuvalue, max(peak_time) FILTER (readingname = 'cpu') AS cputimestamp,
    max(fraction) FILTER (readingname = 'memory') AS memoryvalue,
    max(peak_time) FILTER (readingname = 'memory') AS memorytimestamp
FROM scaled GROUP BY ALL
