-- Each organisation's loyalty programme.
WITH totals AS (
    SELECT organizationid, unitname AS organizationname, count(*) AS total_customers,
        count(*) FILTER (ordercount > 0) AS active_customers, count(*) FILTER (ordercount = 0) AS inactive_customers,
        sum(ordercount)::bigint AS reported_orders, sum(kiosk_orders)::bigint AS kiosk_orders,
        sum(amount_spent)::decimal(22,3) AS amount_spent
    FROM customer_lifetime_spend JOIN current_units ON id = organizationid GROUP BY organizationid, unitname
)
SELECT *, (round(amount_spent * 1000 / greatest(reported_orders, 1)) / 1000)::decimal(22,3) AS average_spent FROM totals
