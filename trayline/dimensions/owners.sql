-- The organisation of each location that has one.
SELECT locationid, min(organizationid) AS organizationid
FROM unit_parents WHERE organizationtype = 0 GROUP BY locationid
