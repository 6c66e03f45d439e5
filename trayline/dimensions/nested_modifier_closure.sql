-- The modifiers reachable from each item, found by following every path that repeats no group.
WITH RECURSIVE offered AS (
    SELECT * FROM dim_modifier_rules WHERE is_modifier_active AND NOT is_modifier_deleted
), paths AS (
    SELECT menuitemid, catalogid, modifiergroupid, 0 AS nesting_depth, NULL::varchar AS parent_modifier_id,
        [modifiergroupid] AS visited
    FROM item_group_links
    UNION ALL
    SELECT menuitemid, catalogid, nested_group_id, nesting_depth + 1, modifierid, list_append(visited, nested_group_id)
    FROM paths JOIN offered USING (catalogid, modifiergroupid)
    WHERE NOT list_contains(visited, nested_group_id)
), shortest AS (
    SELECT * FROM paths
    QUALIFY row_number() OVER (PARTITION BY menuitemid, modifiergroupid ORDER BY nesting_depth, parent_modifier_id) = 1
)
SELECT menuitemid, modifiergroupid, modifierid, nesting_depth, parent_modifier_id
FROM shortest JOIN offered USING (catalogid, modifiergroupid)
