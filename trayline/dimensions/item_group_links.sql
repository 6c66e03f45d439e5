-- Each item's first link to each modifier group.
SELECT menuitemid, catalogid, link.modifiergroupid,
    link.min_selection AS item_min_selection, link.max_selection AS item_max_selection
FROM menu_items, unnest(modifiergroups) WITH ORDINALITY AS t(link, n)
QUALIFY row_number() OVER (PARTITION BY menuitemid, link.modifiergroupid ORDER BY n) = 1
