-- Lines at owned locations with their item, order, time and weather.
SELECT l.locationid, transactionheaderid, itemid, itemname, o.organizationid, menuitemid, itemquantity, l.itemunitprice,
    coalesce(upselllevel, '') AS upselllevel, frequentcustomerid, ordertotal, businessdate, item_class_type,
    categoryname,
    ordertypelabel, year(businessdate)::int AS yyyy, month(businessdate)::int AS mm, day(businessdate)::int AS dd,
    week(businessdate)::int AS ww, hour(orderdatelocal)::int AS hh, humidity, weather_condition, temperature_c
FROM fact_order_lines l
JOIN fact_orders USING (locationid, transactionheaderid)
JOIN owners o USING (locationid)
LEFT JOIN menu_items USING (menuitemid)
LEFT JOIN current_categories USING (locationid, categoryid)
LEFT JOIN dim_order_type USING (locationid, kioskid, ordertypeid)
LEFT JOIN hourly_weather w ON w.locationid = l.locationid AND weatherdate = businessdate AND w.hh = hour(orderdatelocal)
