-- The first delivery of each kiosk event and incident.
WITH routed AS (
    SELECT 'kiosk' AS route, * FROM kiosk_events UNION ALL BY NAME SELECT 'incident' AS route, * FROM incident_events
)
SELECT route, id, locationid, eventcategory, eventtype, token, eventinstant, syscosmosts, bronze_folderpath FROM routed
QUALIFY row_number() OVER (PARTITION BY route, id, locationid ORDER BY bronze_folderpath) = 1
