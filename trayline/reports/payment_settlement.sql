-- Payments and refunds by local day and tender.
WITH movements AS (
    SELECT locationid, orderdateutc AS moved_at, paymentintegrationlabel, paymentmethod, 'payment' AS kind,
        paymentamt AS amount
    FROM fact_payments
    UNION ALL
    SELECT locationid, refunded_at, paymentintegrationlabel, paymentmethod,
        if(p.transactionheaderid IS NULL, 'unmatched', 'refund'), refundamount
    FROM fact_refunds r LEFT JOIN fact_payments p USING (locationid, orderid, paymentid)
    QUALIFY row_number() OVER (PARTITION BY locationid, r.transactionheaderid ORDER BY p.transactionheaderid) = 1
)
SELECT locationid, timezone(coalesce(tz, 'America/New_York'), timezone('UTC', moved_at))::date AS settlement_date,
    paymentintegrationlabel, paymentmethod,
    count(*) FILTER (kind = 'payment') AS payment_count,
    coalesce(sum(amount) FILTER (kind = 'payment'), 0)::decimal(22,3) AS paid_amount,
    count(*) FILTER (kind <> 'payment') AS refund_count,
    coalesce(sum(amount) FILTER (kind <> 'payment'), 0)::decimal(22,3) AS refunded_amount,
    count(*) FILTER (kind = 'unmatched') AS unmatched_refunds,
    (paid_amount - refunded_amount)::decimal(22,3) AS net_amount
FROM movements LEFT JOIN zones USING (locationid)
GROUP BY locationid, settlement_date, paymentintegrationlabel, paymentmethod
