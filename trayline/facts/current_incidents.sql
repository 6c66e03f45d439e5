-- Each incident with the newest notice of the first run that had one.
WITH stored AS (
    SELECT *, if(bronze_folderpath < 'events/raw/2026/03/09/00', 1, 2) AS notice_run FROM notice_deliveries
    QUALIFY row_number() OVER (PARTITION BY incidentid, eventtoken ORDER BY notice_run, age) = 1
)
SELECT incidentid, eventtoken, locationid, organizationid, deviceid, occurred_at,
    incidenttype, incidentcount, firstoccurred, lastoccurred, notice_run
FROM failed_submissions LEFT JOIN stored USING (incidentid, eventtoken, eventcategory, eventtype)
