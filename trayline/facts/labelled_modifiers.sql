-- Every bought modifier with the labels that the menu's rules give it.
WITH ruled AS (
    SELECT b.*, r.is_default, g.min_selection, g.max_selection,
        g.min_selection >= 1 AND g.max_selection >= 1 AS is_forced
    FROM fact_line_modifiers b
    LEFT JOIN dim_modifier_rules r ON r.modifiergroupid = b.modifiergroupid AND r.modifierid = b.modifierid
    LEFT JOIN current_modifier_groups g ON g.modifiergroupid = b.modifiergroupid
)
SELECT *,
    CASE is_default WHEN true THEN 'default' WHEN false THEN
        CASE WHEN is_forced THEN 'required' WHEN min_selection = 0 AND max_selection >= 0 THEN 'optional' END
    END AS selection_type,
    CASE selection_type || ' ' || sign(modifierquantity) || if(is_forced, ' forced', '')
        WHEN 'optional 1' THEN 'added' WHEN 'required 1 forced' THEN 'selected'
        WHEN 'default 1 forced' THEN 'kept' WHEN 'default 0 forced' THEN 'removed'
    END AS modifier_action
FROM ruled
