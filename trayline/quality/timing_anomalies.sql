-- Incomplete and negative timings, and impossible event times, per location.
WITH judged AS (
    SELECT *, list_count([orderstarttime, reviewordertime, checkouttime, paystarttime, sessionendtime]) AS milestones,
        list_min([precheckouttime, postcheckouttime, menupagetime, reviewpagetime, paymentpagetime, totalordertime])
            AS shortest
    FROM order_page_timings
    UNION ALL BY NAME
    SELECT locationid, id, instant FROM kiosk_events
)
SELECT locationid, count(transactionheaderid) AS order_count, count(*) FILTER (milestones = 5) AS complete_orders,
    count(*) FILTER (milestones = 0) AS orders_without_milestones, count(*) FILTER (shortest < 0) AS negative_orders,
    count(*) FILTER (reviewpagetime < 0) AS negative_review_orders,
    count(DISTINCT id) FILTER (instant > TIMESTAMP '2026-03-17') AS future_events,
    count(DISTINCT id) FILTER (instant IS NULL) AS unreadable_events
FROM judged GROUP BY locationid
