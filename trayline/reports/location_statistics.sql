-- Each owned location beside its organisation.
WITH organization_sales AS (
    SELECT organizationid, count(*) AS org_orders, sum(ordertotal) AS org_sales,
        round(org_sales * 1000 / count(ordertotal)) / 1000 AS org_average
    FROM fact_orders JOIN owners USING (locationid) GROUP BY organizationid
), loyalty AS (
    SELECT organizationid, count(*) AS accounts, sum(ordercount) AS reported FROM current_customers GROUP BY ALL
), ranked AS (
    SELECT locationid, menuitemid, count(*) AS n FROM fact_order_lines WHERE menuitemid IS NOT NULL
    GROUP BY locationid, menuitemid
    QUALIFY dense_rank() OVER (PARTITION BY locationid ORDER BY n DESC) <= 20
), popular AS (
    SELECT locationid, string_agg(menuitemid || ':' || n, ',' ORDER BY n DESC, menuitemid) AS popular_items
    FROM ranked GROUP BY ALL
)
SELECT locationid, w.organizationid, coalesce(order_count, 0) AS loc_orders,
    coalesce(sales_total, 0)::decimal(22,3) AS loc_sales, coalesce(average_ticket, 0)::decimal(12,3) AS loc_average,
    first_order, last_order, coalesce(s.org_orders, 0) AS org_orders,
    coalesce(s.org_sales, 0)::decimal(22,3) AS org_sales,
    coalesce(s.org_average, 0)::decimal(12,3) AS org_average,
    coalesce(accounts, 0) AS loyalty_customers, coalesce(reported, 0)::bigint AS loyalty_orders,
    (SELECT count(*) FROM fact_order_lines l WHERE l.locationid = w.locationid) AS total_lines,
    order_type_labels, popular_items
FROM owners w
LEFT JOIN organization_sales s USING (organizationid)
LEFT JOIN loyalty USING (organizationid)
LEFT JOIN location_sales USING (locationid)
LEFT JOIN kiosk_details USING (locationid)
LEFT JOIN popular USING (locationid)
