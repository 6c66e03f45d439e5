-- Each account's kiosk orders and spend.
SELECT frequentcustomerid, organizationid, ordercount, count(transactionheaderid) AS kiosk_orders,
    coalesce(sum(ordertotal), 0)::decimal(22,3) AS amount_spent, max(orderdateutc) AS last_order_utc
FROM current_customers LEFT JOIN fact_orders USING (frequentcustomerid) GROUP BY ALL
