-- Each order with the timings of its session.
SELECT o.locationid, transactionheaderid, s.* EXCLUDE (locationid, ordersessionid)
FROM fact_orders o LEFT JOIN session_pages s ON s.locationid = o.locationid AND s.ordersessionid = o.ordersessionid
