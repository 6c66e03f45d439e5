-- The surviving copy of each event that had several.
SELECT locationid, token, eventcategory, eventtype, eventinstant, id, syscosmosts, syscosmosticks, bronze_folderpath,
    count(*) OVER copies - 1 AS removed
FROM device_events
WINDOW copies AS (PARTITION BY locationid, token, eventcategory, eventtype, eventinstant)
QUALIFY removed > 0
    AND row_number() OVER (copies ORDER BY syscosmosts DESC, syscosmosticks DESC, id DESC, bronze_folderpath DESC) = 1
