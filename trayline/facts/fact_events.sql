-- The deduplicated kiosk events of known tenants.
SELECT locationid, eventtoken, eventcategory, eventtype, eventinstant, companyid, application, eventmodule, severity,
    deviceid, dateid, syscosmosticks, syscosmosts
FROM identified_events e
WHERE EXISTS (SELECT 1 FROM unit_parents p WHERE p.locationid = e.locationid AND organizationid = companyid)
QUALIFY row_number() OVER (
    PARTITION BY locationid, eventtoken, eventcategory, eventtype, eventinstant
    ORDER BY syscosmosticks DESC, recency DESC) = 1
