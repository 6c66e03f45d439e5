-- Listings at owned locations with their item's attributes and rating.
SELECT l.locationid, categoryid, menuitemid, organizationid, unitname AS locationname, categoryname, i.catalogid,
    i.menuitemname, i.entitytype, i.item_class_type, i.itemunitprice, i.calories, i.is_vegetarian, i.is_item_active,
    i.is_item_deleted, average_rating, rating_count
FROM listings l JOIN owners USING (locationid) JOIN menu_items i USING (menuitemid)
LEFT JOIN item_ratings USING (menuitemid)
JOIN current_units u ON u.id = l.locationid
