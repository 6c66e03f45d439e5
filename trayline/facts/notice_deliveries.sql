-- Every delivery of a notice about an incident.
WITH notices AS (
    SELECT *, CASE WHEN json_valid(eventdata) THEN eventdata::json END AS payload,
        payload ->> 'incidentId' AS incidentid,
        payload ->> 'firstOccurred' AS first_text, payload ->> 'lastOccurred' AS last_text
    FROM device_events WHERE lower(eventmodule) = 'job'
)
SELECT incidentid, token AS eventtoken, eventcategory, eventtype, payload ->> 'incidentType' AS incidenttype,
    try_cast(payload ->> 'incidentCount' AS int) AS incidentcount,
    coalesce(try_strptime(first_text, '%m/%d/%Y %I:%M:%S %p'), iso_time(first_text)) AS firstoccurred,
    coalesce(try_strptime(last_text, '%m/%d/%Y %I:%M:%S %p'), iso_time(last_text)) AS lastoccurred,
    bronze_folderpath,
    row_number() OVER (ORDER BY syscosmosts DESC, syscosmosticks DESC, id DESC, bronze_folderpath DESC) AS age
FROM notices WHERE incidentid IS NOT NULL
