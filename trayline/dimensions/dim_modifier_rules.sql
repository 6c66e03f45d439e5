-- Each modifier in each group, with the group's limits and the modifier's own attributes.
WITH pairs AS (
    SELECT * FROM modifier_feed
    QUALIFY row_number() OVER (PARTITION BY modifiergroupid, modifierid
        ORDER BY sysinserttime DESC, modified_on DESC) = 1
)
SELECT p.modifiergroupid, p.modifierid, p.catalogid, p.is_default, p.nested_group_id,
    g.modifiergroupname, g.min_selection, g.max_selection,
    m.modifiername, m.price, m.classification, m.is_modifier_active, m.is_modifier_deleted
FROM pairs p
JOIN current_modifier_groups g ON g.modifiergroupid = p.modifiergroupid
JOIN current_modifiers m ON m.modifierid = p.modifierid
