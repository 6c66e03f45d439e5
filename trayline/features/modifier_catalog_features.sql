-- The modifier choices in each location's catalogs.
SELECT locationid, menuitemid, modifiergroupid, modifierid, organizationid, catalogid, item_min_selection,
    item_max_selection,
    modifiergroupname, min_selection, max_selection, modifiername, price, is_default, is_modifier_active,
    is_modifier_deleted
FROM location_catalogs JOIN item_group_links USING (catalogid)
JOIN dim_modifier_rules USING (catalogid, modifiergroupid)
