-- Labelled purchases of modifiers from the location's own catalogs.
SELECT b.locationid, transactionheaderid, itemid, b.modifiergroupid, modifierid, organizationid, menuitemid,
    modifierquantity,
    modifierprice, b.businessdate, frequentcustomerid, item_class_type, classification AS modifier_class_type,
    b.is_default,
    b.min_selection, b.max_selection, selection_type, modifier_action, year(b.businessdate)::int AS yyyy,
    week(b.businessdate)::int AS ww
FROM labelled_modifiers b JOIN fact_orders USING (locationid, transactionheaderid)
JOIN menu_items USING (menuitemid) JOIN current_modifiers m USING (modifierid)
JOIN location_catalogs c ON c.locationid = b.locationid AND c.catalogid = m.catalogid
