-- Impressions of modifiers from the location's own catalogs.
SELECT s.locationid, transactionheaderid, menuitemid, modifierid, shown_position, organizationid, m.catalogid,
    modifiername,
    classification AS modifier_class_type, price AS modifierprice, menuitemname, item_class_type, selection_type,
    strategy,
    score, selected, pre_selected, frequentcustomerid, businessdate, year(businessdate)::int AS yyyy,
    week(businessdate)::int AS ww
FROM fact_modifier_impressions s JOIN menu_items USING (menuitemid) JOIN current_modifiers m USING (modifierid)
JOIN location_catalogs c ON c.locationid = s.locationid AND c.catalogid = m.catalogid
