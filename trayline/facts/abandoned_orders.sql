-- The newest cancellation or abandonment of each session, as a zero-value order.
WITH endings AS (
    SELECT *, token AS ordersessionid FROM kiosk_events
    WHERE token <> '' AND eventcategory IN ('Order', 'insight')
        AND eventtype IN ('Cancelled', 'OrderCancelled', 'Abandoned', 'Exception')
        AND device IN (SELECT kioskid FROM current_kiosks WHERE NOT istestkiosk)
    QUALIFY recency = max(recency) OVER (PARTITION BY locationid, token)
)
SELECT locationid, ordersessionid, 'abort-' || id AS transactionheaderid, device AS kioskid,
    'ord-' || coalesce(nullif(payload ->> '$.order.sessionId', ''), token) AS orderid,
    if(eventtype LIKE '%Cancelled', 'Cancelled', 'Abandoned') AS orderstatus,
    CASE payload ->> 'channel' WHEN '1' THEN 'OnlineOrdering' WHEN '2' THEN 'External' ELSE 'Kiosk' END AS channel,
    instant AS orderdateutc, timezone(coalesce(tz, 'America/New_York'), timezone('UTC', instant)) AS orderdatelocal,
    0::decimal(12,3) AS ordertotal, orderstarttime, checkouttime, sessionendtime, totalordertime
FROM endings LEFT JOIN zones USING (locationid) LEFT JOIN session_pages USING (locationid, ordersessionid)
