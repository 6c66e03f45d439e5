-- The order types seen on each kiosk.
WITH newest AS (
    SELECT locationid, kioskid, ordertypeid, coalesce(nullif(trim(d.ordertypelabel), ''), ordertypeid) AS ordertypelabel
    FROM fact_orders JOIN kept_documents d USING (locationid, transactionheaderid)
    WHERE kioskid <> '' AND ordertypeid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY locationid, kioskid, ordertypeid ORDER BY syscosmosts DESC, id DESC) = 1
)
SELECT *, row_number() OVER (ORDER BY locationid, kioskid, ordertypeid) AS ordertype_key FROM newest
