-- The failed submissions of known tenants, as last delivered.
SELECT id AS incidentid, token AS eventtoken, eventcategory, eventtype, locationid, companyid AS organizationid,
    device AS deviceid, iso_time(eventinstant) AS occurred_at
FROM incident_events e
WHERE EXISTS (SELECT 1 FROM unit_parents p WHERE p.locationid = e.locationid AND p.organizationid = companyid)
QUALIFY row_number() OVER (
    PARTITION BY id, token ORDER BY syscosmosts DESC, syscosmosticks DESC, bronze_folderpath DESC) = 1
