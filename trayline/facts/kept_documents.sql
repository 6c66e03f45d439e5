-- The document that counts for each placed order.
SELECT *, id AS transactionheaderid, iso_time(orderdate) AS orderdateutc FROM order_docs
WHERE doctype = 'order-placed' AND locationid IS NOT NULL AND istestorder IS NOT TRUE
QUALIFY row_number() OVER (
    PARTITION BY locationid, id ORDER BY orderdateutc DESC, syscosmosts DESC, bronze_folderpath DESC) = 1
