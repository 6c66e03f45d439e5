-- The labelled modifiers of orders that recorded no action.
SELECT locationid, transactionheaderid, itemid AS orderitemid, modifiergroupid, modifierid, menuitemid,
    modifierquantity,
    selection_type, modifier_action, 6 AS sourceid
FROM labelled_modifiers ANTI JOIN recorded_modifier_interactions USING (locationid, transactionheaderid)
WHERE locationid LIKE 'loc-%'
