-- The staged rows that a ten-minute tail keeps and deletes.
WITH order_rows AS (
    SELECT * FROM staged_entities WHERE entity IN ('header', 'item', 'combo_component')
), judged AS (
    SELECT entity, locationid, syscosmosts, coalesce(istestorder OR syscosmosts + 600 < (
        SELECT max(syscosmosts) FROM order_rows WHERE entity = 'header' AND istestorder IS NOT TRUE), false) AS expired
    FROM order_rows
    UNION ALL
    SELECT 'kiosk_event', locationid, syscosmosts, syscosmosts + 600 < max(syscosmosts) OVER ()
    FROM route_device_events WHERE route = 'kiosk'
)
SELECT entity, locationid, count(*) FILTER (NOT expired) AS rows_kept, count(*) FILTER (expired) AS rows_deleted,
    min(syscosmosts) FILTER (NOT expired) AS oldest_kept
FROM judged GROUP BY entity, locationid
