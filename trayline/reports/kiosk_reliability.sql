-- Each kiosk's daily uptime, peaks, incidents and orders.
WITH states AS (
    SELECT *, lag(device_status, 1, 'none') OVER (PARTITION BY locationid, deviceid ORDER BY lasteventtime) AS previous
    FROM device_state
), days AS (
    SELECT locationid, deviceid, lasteventtime::date AS utc_date, count(*) AS reports,
        count(*) FILTER (device_status = 'Up') AS up_reports, up_reports / reports AS up_share,
        count(*) FILTER (device_status = 'Down' AND previous <> 'Down') AS outages
    FROM states GROUP BY locationid, deviceid, utc_date
), peaks AS (
    SELECT locationid, deviceid, strptime(dateid::varchar, '%Y%m%d%H')::date AS utc_date,
        max(cpuvalue) AS peak_cpu, max(memoryvalue) AS peak_memory
    FROM device_telemetry GROUP BY ALL
), failed AS (
    SELECT locationid, deviceid, occurred_at::date AS utc_date, count(*) AS failures FROM order_failure_incidents
    GROUP BY ALL
), sold AS (
    SELECT locationid, kioskid AS deviceid, orderdateutc::date AS utc_date, count(*) AS placed FROM fact_orders
    GROUP BY ALL
)
SELECT days.*, peak_cpu, peak_memory, coalesce(failures, 0) AS incidents, coalesce(placed, 0) AS order_count
FROM days
LEFT JOIN peaks USING (locationid, deviceid, utc_date)
LEFT JOIN failed USING (locationid, deviceid, utc_date)
LEFT JOIN sold USING (locationid, deviceid, utc_date)
