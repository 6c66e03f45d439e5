-- Each listed item's weekly share of lines.
WITH counted AS (
    SELECT locationid, organizationid, menuitemid, date_trunc('week', businessdate)::date AS week_start
    FROM fact_order_lines JOIN fact_orders USING (locationid, transactionheaderid) JOIN owners USING (locationid)
    SEMI JOIN menu_feed USING (locationid, categoryid)
    WHERE businessdate IS NOT NULL
), grid AS (
    SELECT DISTINCT locationid, organizationid, week_start, menuitemid, loc_total
    FROM (SELECT locationid, organizationid, week_start, count(*) AS loc_total FROM counted GROUP BY ALL)
    JOIN listings USING (locationid) JOIN menu_items i USING (menuitemid)
    WHERE i.item_created_on < week_start + 7
)
SELECT locationid, week_start, menuitemid, organizationid,
    coalesce(here, 0) AS loc_count, loc_total, 100 * loc_count / loc_total AS loc_pct,
    coalesce(everywhere, 0) AS org_count, org_total, 100 * org_count / org_total AS org_pct
FROM grid
JOIN (SELECT organizationid, week_start, count(*) AS org_total FROM counted
    GROUP BY ALL) USING (organizationid, week_start)
LEFT JOIN (SELECT locationid, week_start, menuitemid, count(*) AS here FROM counted GROUP BY ALL)
    USING (locationid, week_start, menuitemid)
LEFT JOIN (SELECT organizationid, week_start, menuitemid, count(*) AS everywhere FROM counted GROUP BY ALL)
    USING (organizationid, week_start, menuitemid)
