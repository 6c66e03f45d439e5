-- One header per placed order.
SELECT locationid, transactionheaderid,
    CASE WHEN d.orderid LIKE 'ord-_%' THEN d.orderid
        ELSE 'ord-' || if(d.orderid = 'ord-' AND kiosksessionid <> '', kiosksessionid, id[8:]) END AS orderid,
    kiosksessionid AS ordersessionid, kiosksource.kioskId AS kioskid, loyaltyuser.id AS frequentcustomerid,
    orderdateutc,
    timezone(coalesce(tz, 'America/New_York'), timezone('UTC', orderdateutc)) AS orderdatelocal,
    strftime(orderdatelocal, '%Y%m%d%H')::int AS dateid,
    coalesce(try_cast(regexp_extract(d.businessdate, '^\d{4}-\d\d-\d\d') AS date), orderdatelocal::date)
        AS businessdate,
    CASE d.channel WHEN 0 THEN 'Kiosk' WHEN 1 THEN 'OnlineOrdering' ELSE 'External' END AS channel,
    coalesce(nullif(trim(ordertype), ''), nullif(trim(ordertypelabel), '')) AS ordertypeid,
    coalesce(nullif(list_count(orderitems), 0), list_count(combos), 0)::int AS numberofitems,
    coalesce(list_count(paymentdetails), 0)::int AS numberofpayments,
    if(numberofpayments > 0, 'paid', NULL) AS paymentstatus,
    totals.total AS ordertotal, totals.subTotal AS ordersubtotal, totals.tax AS ordertax, totals.tip AS ordertip
FROM kept_documents d LEFT JOIN zones USING (locationid)
