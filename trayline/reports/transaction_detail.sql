-- Every line with readable names and its location's totals.
WITH headers AS (
    SELECT *, (sum(ordertotal) OVER w)::decimal(22,3) AS location_total,
        (sum(ordertax) OVER w)::decimal(22,3) AS location_tax,
        (sum(ordertip) OVER w)::decimal(22,3) AS location_tip
    FROM fact_orders WINDOW w AS (PARTITION BY locationid)
)
SELECT l.locationid, transactionheaderid, itemid, itemname, orderid, businessdate, ordertotal, unitname AS locationname,
    kioskname, categoryname, menuitemname, ordercount AS customer_ordercount, location_total, location_tax, location_tip
FROM fact_order_lines l
JOIN headers USING (locationid, transactionheaderid)
LEFT JOIN current_kiosks USING (locationid, kioskid)
LEFT JOIN current_categories USING (locationid, categoryid)
LEFT JOIN menu_items USING (menuitemid)
LEFT JOIN current_customers USING (frequentcustomerid)
LEFT JOIN current_units u ON u.id = l.locationid
