-- The funnel of each session on each device.
WITH steps AS (
    SELECT locationid, token, device, instant, lower(eventcategory || '/' || eventtype) AS step
    FROM kiosk_events WHERE application = 'nge' AND eventmodule = 'kiosk' AND token <> ''
), sessions AS (
    SELECT locationid, token AS eventtoken, device AS deviceid,
        min(instant) FILTER (step = 'session/started') AS sessionstart,
        min(instant) FILTER (step = 'service/select') AS menustart,
        min(instant) FILTER (step = 'item/selected') AS itemstart,
        max(instant) FILTER (step = 'checkout/viewed') AS checkoutstart,
        min(instant) FILTER (step = 'payment/create') AS paymentstart,
        max(instant) FILTER (step = 'order/paidinfull') AS paymentend,
        max(instant) FILTER (step = 'session/closed') AS orderend
    FROM steps GROUP BY ALL
)
SELECT *,
    ifnull(epoch(menustart - sessionstart), 0)::decimal(16,3) AS starttomenu,
    ifnull(epoch(itemstart - menustart), 0)::decimal(16,3) AS menutoitem,
    ifnull(epoch(checkoutstart - itemstart), 0)::decimal(16,3) AS itemtocheckout,
    ifnull(epoch(paymentstart - checkoutstart), 0)::decimal(16,3) AS checkouttopayment,
    ifnull(epoch(paymentend - paymentstart), 0)::decimal(16,3) AS paytopaid,
    ifnull(epoch(orderend - paymentend), 0)::decimal(16,3) AS payendtoend,
    ifnull(epoch(checkoutstart - sessionstart), 0)::decimal(16,3) AS starttocheckout,
    ifnull(epoch(orderend - checkoutstart), 0)::decimal(16,3) AS checkouttoend,
    ifnull(epoch(orderend - sessionstart), 0)::decimal(16,3) AS totalordertime
FROM sessions
WHERE least(sessionstart, menustart, itemstart, checkoutstart, paymentstart, paymentend, orderend) IS NOT NULL
