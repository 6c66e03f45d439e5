-- Each line's product, once under its daypart and once under 'All Day'.
WITH timed AS (
    SELECT locationid, frequentcustomerid, itemtype, if(itemtype = 'item', menuitemid, comboid) AS productid,
        hour(orderdatelocal) AS h
    FROM fact_order_lines JOIN fact_orders USING (locationid, transactionheaderid)
    WHERE productid IS NOT NULL
)
SELECT *, 'All Day' AS daypart FROM timed
UNION ALL
SELECT *, CASE WHEN h < 6 OR h > 20 THEN 'Late Night' WHEN h < 11 THEN 'Breakfast' WHEN h < 14 THEN 'Lunch'
    WHEN h < 17 THEN 'Afternoon/Snack' ELSE 'Dinner' END
FROM timed WHERE h IS NOT NULL
