-- The modifiers in each item's own groups.
SELECT menuitemid, modifiergroupid, modifierid, catalogid, item_min_selection, item_max_selection, is_default
FROM item_group_links JOIN dim_modifier_rules USING (catalogid, modifiergroupid)
