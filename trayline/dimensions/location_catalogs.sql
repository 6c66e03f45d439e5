-- The catalogs that each owned location uses.
SELECT DISTINCT locationid, organizationid, catalogid
FROM listings JOIN owners USING (locationid) WHERE catalogid IS NOT NULL
