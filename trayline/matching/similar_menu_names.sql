-- The ten most similar items of each modifier, by comparing all pairs in a catalog.
WITH compared AS (
    SELECT catalogid, modifierid, menuitemid, a.name_key AS modifier_key, b.name_key AS item_key,
        len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
    FROM (SELECT DISTINCT catalogid, modifierid, modifiername FROM dim_modifier_rules)
    JOIN menu_items USING (catalogid)
    JOIN name_forms a ON a.name = modifiername
    JOIN name_forms b ON b.name = menuitemname
    WHERE NOT is_item_deleted
)
SELECT *, (row_number() OVER (PARTITION BY catalogid, modifierid ORDER BY similarity DESC, menuitemid))::int
    AS match_rank
FROM compared WHERE similarity >= 0.4 QUALIFY match_rank <= 10
