-- Offers with their order, item class and time.
SELECT DISTINCT locationid, transactionheaderid, recommendationid, offereditem, selecteditem, upselltype, quantity,
    organizationid, frequentcustomerid, item_class_type, businessdate, year(businessdate)::int AS yyyy,
    month(businessdate)::int AS mm, day(businessdate)::int AS dd, week(businessdate)::int AS ww,
    hour(orderdatelocal)::int AS hh
FROM offer_analysis
LEFT JOIN fact_orders USING (locationid, transactionheaderid)
LEFT JOIN owners USING (locationid)
LEFT JOIN menu_items ON menuitemid = if(offereditem LIKE 'cat-%', selecteditem, offereditem)
