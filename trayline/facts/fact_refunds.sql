-- The refunds of paid orders.
SELECT * FROM refund_documents
SEMI JOIN (SELECT * FROM fact_orders WHERE numberofpayments > 0) USING (locationid, orderid)
