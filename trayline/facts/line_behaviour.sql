-- Each line joined to all the events of its session.
SELECT l.locationid, l.transactionheaderid, itemid, itemname,
    count(*) FILTER (eventtype IN ('ItemCustomizeClicked', 'CustomizeItemSelected', 'ComboCustomizeClicked')) > 0
        AS customize,
    count(*) FILTER (eventtype = 'ComboSizeSelected') > 0 AS upgrade,
    NOT customize AS asis,
    max(instant) FILTER (eventtype IN ('RegularItemSelected', 'ComboItemSelected', 'ComboComponentItemSelected'))
        AS itemselectedtime,
    max(instant) FILTER (eventtype IN ('AddToCartClicked', 'AddAsIsSelected')) AS addtocarttime,
    coalesce(abs(epoch(addtocarttime - itemselectedtime)), 0)::decimal(16,3) AS totaltime
FROM fact_order_lines l
JOIN fact_orders o USING (locationid, transactionheaderid)
LEFT JOIN kiosk_events e
    ON e.locationid = l.locationid AND e.token = if(itemsessionid IS NULL, NULL, nullif(ordersessionid, ''))
GROUP BY l.locationid, l.transactionheaderid, itemid, itemname
