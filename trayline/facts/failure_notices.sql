-- The newest notice about each incident.
SELECT * EXCLUDE (bronze_folderpath, age) FROM notice_deliveries
QUALIFY row_number() OVER (PARTITION BY incidentid, eventtoken ORDER BY age) = 1
