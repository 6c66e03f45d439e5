-- The failed submissions of known tenants, with their notices.
SELECT incidentid, eventtoken, locationid, organizationid, deviceid, occurred_at,
    incidenttype, incidentcount, firstoccurred, lastoccurred
FROM failed_submissions LEFT JOIN failure_notices USING (incidentid, eventtoken, eventcategory, eventtype)
