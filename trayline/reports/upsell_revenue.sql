-- Each upsold line with the first offer that selected its item.
SELECT l.locationid, l.transactionheaderid, itemid, itemname, organizationid, businessdate, menuitemid, upselllevel,
    upsell.upsellPromptItemId AS upsellpromptitemid, recommendationid, offereditem, upselltype, upsellgroupid,
    upsellgroupname, (itemquantity * itemunitprice::decimal(22,3))::decimal(22,3) AS revenue
FROM sourced_lines l
JOIN fact_orders USING (locationid, transactionheaderid)
LEFT JOIN owners USING (locationid)
LEFT JOIN offer_analysis o
    ON o.locationid = l.locationid AND o.transactionheaderid = l.transactionheaderid AND selecteditem = menuitemid
WHERE upselllevel IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY l.locationid, l.transactionheaderid, itemid, itemname
    ORDER BY recommendationid, offereditem, upselltype, upsellgroupid) = 1
