-- Non-test kiosks at active, live locations.
SELECT k.locationid, k.kioskid AS deviceid, k.devicestate
FROM current_kiosks k JOIN current_units u ON u.id = k.locationid
WHERE NOT k.istestkiosk AND u.active AND u.unitstatus = 2
