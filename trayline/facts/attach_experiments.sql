-- Each order with the A/B test of its session.
SELECT locationid, transactionheaderid, ordersessionid, abtestid, experimentid, variantid, ordertotal
FROM fact_orders LEFT JOIN experiment_assignments USING (ordersessionid)
