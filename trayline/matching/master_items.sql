-- Listings that share a name at their location, under a version 5 UUID in the DNS namespace.
WITH shared AS (
    SELECT locationid, categoryid, menuitemid, lower(trim(menuitemname)) AS name_key,
        sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(locationid || ':' || name_key)) AS h
    FROM listings WHERE menuitemname IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY locationid, name_key) > 1
), sold AS (
    SELECT locationid, menuitemid, count(*) AS instance_count FROM fact_order_lines GROUP BY ALL
)
SELECT locationid, categoryid, menuitemid, organizationid, name_key,
    printf('mstritm-%s-%s-5%s-%x%s-%s', h[1:8], h[9:12], h[14:16], 8 + ('0x' || h[17])::int % 4, h[18:20], h[21:32])
        AS masteritemid,
    instance_count
FROM shared LEFT JOIN owners USING (locationid) LEFT JOIN sold USING (locationid, menuitemid)
