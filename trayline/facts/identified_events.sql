-- Kiosk events with stand-ins for a missing token or device.
SELECT *, coalesce(nullif(token, ''), nullif(device, ''), syscosmosticks::varchar) AS eventtoken,
    coalesce(nullif(device, ''), if(devicename LIKE 'ksk-%', devicename, device)) AS deviceid,
    strftime(instant, '%Y%m%d%H')::int AS dateid
FROM kiosk_events
