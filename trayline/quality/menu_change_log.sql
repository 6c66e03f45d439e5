-- Updates and deletions between each location's successive menu snapshots.
WITH loads AS (
    SELECT locationid, sysinserttime, row_number() OVER (PARTITION BY locationid ORDER BY sysinserttime) AS n
    FROM menu_feed GROUP BY locationid, sysinserttime
), snapshots AS (
    SELECT *, to_json(struct_pack(menuitemname, itemunitprice, calories, is_item_deleted)) AS state
    FROM menu_feed JOIN loads USING (locationid, sysinserttime) WHERE menuitemid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY locationid, n, menuitemid
        ORDER BY item_modified_on DESC, mapping_modified_on DESC, categoryid DESC) = 1
)
SELECT a.locationid, a.menuitemid, l.sysinserttime AS changed_at, if(b.n IS NULL, 'DELETE', 'UPDATE') AS operation,
    coalesce(if(b.n IS NULL, a.modified_by, b.modified_by), 'system') AS user_name,
    a.menuitemname AS old_name, b.menuitemname AS new_name, a.itemunitprice AS old_price, b.itemunitprice AS new_price,
    a.calories AS old_calories, b.calories AS new_calories, a.is_item_deleted AS old_deleted,
    b.is_item_deleted AS new_deleted
FROM snapshots a
JOIN loads l ON l.locationid = a.locationid AND l.n = a.n + 1
LEFT JOIN snapshots b ON b.locationid = a.locationid AND b.menuitemid = a.menuitemid AND b.n = l.n
WHERE b.n IS NULL OR a.state <> b.state
