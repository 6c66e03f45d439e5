-- The tenders of each order.
WITH tenders AS (
    SELECT locationid, transactionheaderid, p FROM kept_documents, unnest(paymentdetails) WITH ORDINALITY t(p, n)
    WHERE p IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY locationid, transactionheaderid, p.transactionId ORDER BY n) = 1
)
SELECT locationid, transactionheaderid, p.transactionId AS paymentid, p.paymentIntegrationId AS paymentintegrationid,
    p.paymentIntegrationLabel AS paymentintegrationlabel, p.paymentMethod AS paymentmethod,
    p.paymentCardName AS paymentcardtype, p.amount AS paymentamt, orderid, kioskid, orderdateutc
FROM tenders JOIN fact_orders USING (locationid, transactionheaderid)
