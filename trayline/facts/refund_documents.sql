-- The newest delivery of each refund, with the status that the refunds of its order id add up to.
WITH newest AS (
    SELECT *, iso_time(orderdate) AS refunded_at FROM order_docs
    WHERE doctype IN ('order-refund-amount', 'order-refund-transaction')
    QUALIFY row_number() OVER (PARTITION BY locationid, id ORDER BY syscosmosts DESC, bronze_folderpath DESC) = 1
)
SELECT locationid, id AS transactionheaderid, orderid, originaltransactionid AS paymentid, refundtransactionid,
    refundtype,
    refundedamount AS refundamount, refunded_at,
    first_value(if(refundtype ILIKE 'fullrefund', 'Fully refunded', 'Partially refunded')) OVER (
        PARTITION BY locationid, orderid ORDER BY refunded_at DESC, id DESC) AS order_paymentstatus
FROM newest
