-- Monthly sales and guests for every parent of a location.
WITH guests_per_order AS (
    SELECT locationid, transactionheaderid, count(*) AS meals
    FROM fact_order_lines JOIN menu_items USING (menuitemid) WHERE guest = 1 GROUP BY ALL
)
SELECT organizationid, date_trunc('month', orderdatelocal)::date AS period_start, count(*) AS transactioncount,
    coalesce(sum(ordertotal), 0)::decimal(22,3) AS salestotal, coalesce(sum(meals), 0)::bigint AS guests,
    salestotal / transactioncount AS avgtransaction, if(guests = 0, 0, salestotal / guests) AS avgguest,
    guests / transactioncount AS avgguesttransaction
FROM fact_orders
JOIN (SELECT DISTINCT locationid, organizationid FROM unit_parents) USING (locationid)
LEFT JOIN guests_per_order USING (locationid, transactionheaderid)
WHERE orderdatelocal IS NOT NULL GROUP BY organizationid, period_start
