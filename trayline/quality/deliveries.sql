-- Every delivery of an order or an event.
SELECT 'orders' AS entity, bronze_folderpath, locationid, id, syscosmosts FROM order_docs
UNION ALL
SELECT 'events', bronze_folderpath, locationid, id, syscosmosts FROM device_events
