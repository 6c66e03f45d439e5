-- The keys that children name and no parent has.
WITH missing(check_name, locationid, missing_key) AS (
    SELECT 'order_location', locationid, locationid FROM fact_orders ANTI JOIN org_feed u ON u.id = locationid
    UNION ALL SELECT 'order_kiosk', locationid, kioskid FROM fact_orders
    ANTI JOIN kiosk_feed USING (locationid, kioskid)
    UNION ALL SELECT 'order_customer', locationid, frequentcustomerid
        FROM fact_orders ANTI JOIN customer_feed USING (frequentcustomerid)
    UNION ALL SELECT 'line_item', l.locationid, menuitemid FROM fact_order_lines l
    ANTI JOIN menu_feed USING (menuitemid)
    UNION ALL SELECT 'line_modifier', locationid, modifierid FROM fact_line_modifiers
    ANTI JOIN modifier_feed USING (modifierid)
    UNION ALL SELECT 'event_location', locationid, locationid FROM device_events
    ANTI JOIN org_feed u ON u.id = locationid
    UNION ALL SELECT 'survey_order', s.locationid, s.orderid
        FROM survey_responses s
        ANTI JOIN fact_orders o ON o.locationid = s.locationid AND transactionheaderid = s.orderid
)
SELECT *, count(*) AS row_count FROM missing WHERE missing_key IS NOT NULL GROUP BY ALL
