-- Each organisation's sellable items by catalog and category name.
SELECT DISTINCT organizationid, catalogid, categoryname, menuitemid, i.entitytype AS item_type, i.menuitemname,
    i.calories
FROM listings JOIN owners USING (locationid) JOIN menu_items i USING (menuitemid, catalogid)
WHERE i.is_item_active AND NOT i.is_item_deleted AND i.entitytype IN ('Item', 'Combo')
