-- The current registration of each kiosk at each location.
SELECT * FROM kiosk_feed
QUALIFY row_number() OVER (PARTITION BY locationid, kioskid ORDER BY sysinserttime DESC, devicecreatedon DESC) = 1
