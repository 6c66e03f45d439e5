-- How far the sessions of each location, day and variant got.
WITH sessions AS (
    SELECT locationid, eventtoken AS ordersessionid, min(sessionstart) AS started, min(itemstart) AS item,
        min(checkoutstart) AS checkout, min(paymentstart) AS payment
    FROM session_funnel GROUP BY locationid, eventtoken HAVING started IS NOT NULL
), spend AS (
    SELECT locationid, ordersessionid, count(*) AS placed, sum(ordertotal) AS total FROM fact_orders GROUP BY ALL
)
SELECT locationid, timezone(coalesce(tz, 'America/New_York'), timezone('UTC', started))::date AS session_date,
    variantid,
    count(*) AS sessions, count(item) AS reached_item, count(checkout) AS reached_checkout,
    count(payment) AS reached_payment,
    count(placed) AS ordered, count(orderstatus) FILTER (placed IS NULL) AS abandoned,
    coalesce(sum(total), 0)::decimal(22,3) AS sales_total, count(placed) / count(*) AS conversion
FROM sessions
LEFT JOIN spend USING (locationid, ordersessionid)
LEFT JOIN abandoned_orders USING (locationid, ordersessionid)
LEFT JOIN experiment_assignments USING (ordersessionid)
LEFT JOIN zones USING (locationid)
GROUP BY locationid, session_date, variantid
