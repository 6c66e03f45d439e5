-- All trade at each location.
SELECT o.locationid, unitname AS locationname, organizationid, count(*) AS order_count,
    count(DISTINCT businessdate) AS trading_days, sum(ordertotal)::decimal(22,3) AS sales_total,
    (round(sales_total * 1000 / count(ordertotal)) / 1000)::decimal(12,3) AS average_ticket,
    min(orderdatelocal) AS first_order, max(orderdatelocal) AS last_order
FROM fact_orders o LEFT JOIN owners USING (locationid) LEFT JOIN current_units u ON u.id = o.locationid
GROUP BY o.locationid, unitname, organizationid
