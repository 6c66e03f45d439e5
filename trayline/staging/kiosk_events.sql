-- Kiosk events with their instant and payload read. The greatest `recency` is the newest event.
SELECT *, iso_time(eventinstant) AS instant, CASE WHEN json_valid(eventdata) THEN eventdata::json END AS payload,
    row_number() OVER (ORDER BY syscosmosts, syscosmosticks NULLS FIRST, id, bronze_folderpath) AS recency
FROM device_events
WHERE lower(application) = 'nge' AND lower(eventmodule) = 'kiosk' AND locationid IS NOT NULL
