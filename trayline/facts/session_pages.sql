-- The page milestones of each session.
WITH steps AS (
    SELECT locationid, token, instant, lower(eventcategory || '/' || eventtype) AS step
    FROM kiosk_events WHERE token <> '' AND lower(severity) = 'information'
)
SELECT locationid, token AS ordersessionid,
    min(instant) FILTER (step = 'session/started') AS orderstarttime,
    min(instant) FILTER (step IN ('order/revieworderclicked', 'insight/revieworderclicked')) AS reviewordertime,
    min(instant) FILTER (step IN ('order/checkoutclicked', 'insight/checkoutclicked')) AS checkouttime,
    min(instant) FILTER (step = 'payment/create') AS paystarttime,
    max(instant) FILTER (step IN ('session/closed', 'order/closed')) AS sessionendtime,
    epoch(checkouttime - orderstarttime)::decimal(16,3) AS precheckouttime,
    epoch(sessionendtime - checkouttime)::decimal(16,3) AS postcheckouttime,
    epoch(reviewordertime - orderstarttime)::decimal(16,3) AS menupagetime,
    epoch(checkouttime - reviewordertime)::decimal(16,3) AS reviewpagetime,
    epoch(sessionendtime - paystarttime)::decimal(16,3) AS paymentpagetime,
    epoch(sessionendtime - orderstarttime)::decimal(16,3) AS totalordertime
FROM steps GROUP BY locationid, token
