-- The keys held by several rows in each of five checks.
WITH keyed(check_name, key1, key2, key3) AS (
    SELECT 'order_document', locationid, id, NULL FROM order_docs
    UNION ALL SELECT 'event', locationid, id, NULL FROM device_events
    UNION ALL SELECT 'order_session', locationid, kioskid, ordersessionid FROM fact_orders WHERE ordersessionid <> ''
    UNION ALL SELECT 'customer_phone', organizationid, phone, loyaltysource FROM current_customers WHERE phone <> ''
    UNION ALL SELECT 'customer_email', email, NULL, NULL FROM current_customers WHERE email <> ''
)
SELECT *, count(*) AS row_count FROM keyed GROUP BY ALL HAVING row_count > 1
