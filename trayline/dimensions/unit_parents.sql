-- Every parent that a unit lists.
SELECT u.id AS locationid, p.organizationid, p.organizationtype
FROM current_units u, unnest(u.parents) AS t(p)
WHERE p.organizationid IS NOT NULL
