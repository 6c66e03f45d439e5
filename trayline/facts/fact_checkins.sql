-- The latest non-null value of each column among an order's check-ins.
WITH requests AS (
    SELECT *, if(json_type(payload, '$.request') = 'OBJECT', json_extract(payload, '$.request'), payload) AS request,
        row_number() OVER (ORDER BY instant NULLS FIRST, recency) AS n
    FROM kiosk_events SEMI JOIN owners USING (locationid)
    WHERE lower(eventtype) = 'usercheckedin' AND lower(severity) = 'information'
), amounts AS (
    SELECT *, try_cast(request ->> '$.Payments[0].TotalPaid' AS decimal(15,3)) AS paid_cents,
        try_cast(request ->> '$.Payments[0].PreTipTotal' AS decimal(15,3))
            + try_cast(request ->> '$.Payments[0].TipAmount' AS decimal(15,3)) AS total_cents,
        request ->> 'OrderId' AS orderid
    FROM requests
)
SELECT locationid, orderid, arg_max(device, n) AS kioskid, arg_max(nullif(token, ''), n) AS ordersessionid,
    max(instant) AS ordertime, timezone(coalesce(tz, 'America/New_York'), timezone('UTC', ordertime)) AS orderdatelocal,
    arg_max(request ->> '$.Order.OrderIdentity.Name', n) AS customername,
    arg_max(request ->> '$.Order.OrderIdentity.Phone', n) AS customerphone,
    arg_max(if((request ->> 'Payments') = '[]', 'unpaid', 'paid'), n) AS paymentstatus,
    (arg_max(paid_cents, n) * 0.01)::decimal(12,3) AS amountpaid,
    (arg_max(total_cents, n) * 0.01)::decimal(12,3) AS ordertotal,
    arg_max(request ->> '$.Payments[0].PaymentIntegrationLabel', n) AS paymentmethod,
    arg_max(request ->> '$.Payments[0].TenderInfo.CardInfo.CardType', n) AS paymentcardtype
FROM amounts LEFT JOIN zones USING (locationid)
WHERE orderid IS NOT NULL GROUP BY locationid, orderid, tz
