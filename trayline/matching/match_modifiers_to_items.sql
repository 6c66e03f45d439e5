-- The best item for each food modifier. levenshtein counts bytes, so each character is first given a byte of its own.
WITH candidates AS (
    SELECT s.*, i.itemunitprice - m.price AS price_delta, a.plain AS modifier_text, b.plain AS item_text,
        array_to_string(list_distinct(split(modifier_key || item_key, '')), '') AS letters,
        array_to_string([chr(n::int) FOR n IN range(1, length(letters) + 1)], '') AS bytes,
        length(modifier_key || item_key) AS lengths,
        ['small', 'regular', 'large'] AS sizes,
        ['vanilla', 'chocolate', 'strawberry', 'blueberry', 'cucumber', 'hibiscus', 'lavender'] AS flavors,
        list_has_any(a.words, sizes) > list_has_any(b.words, sizes) AS adds_size,
        list_has_any(a.words, flavors) > list_has_any(b.words, flavors) AS adds_flavor
    FROM similar_menu_names s JOIN current_modifiers m USING (modifierid) JOIN menu_items i USING (menuitemid)
    JOIN name_forms a ON a.name = modifiername JOIN name_forms b ON b.name = menuitemname
), scored AS (
    SELECT *, levenshtein(translate(modifier_key, letters, bytes), translate(item_key, letters, bytes)) AS edits,
        (round(10000 * (lengths - edits) / lengths) / 100)::decimal(5,2) AS score
    FROM candidates
), eligible AS (
    SELECT DISTINCT locationid, catalogid, modifierid FROM modifier_catalog_features
    WHERE is_modifier_active AND NOT is_modifier_deleted AND modifiername NOT ILIKE 'no %'
        AND NOT regexp_matches(modifiergroupname, 'level|change|sauce choice', 'i')
)
SELECT locationid, catalogid, modifierid, menuitemid AS matched_menuitemid, score,
    if(score >= 90, 'high', if(score >= 75, 'medium', 'review')) AS tier,
    CASE WHEN length(item_text) > length(modifier_text) AND contains(item_text, modifier_text)
        THEN 'item_extends_modifier'
        WHEN adds_size THEN 'modifier_adds_size' WHEN adds_flavor THEN 'modifier_adds_flavor' ELSE 'near_equal' END
            AS direction,
    price_delta, bool_or(adds_size) OVER w AS is_size_variant, string_agg(menuitemid, ',') OVER w AS all_matches
FROM eligible JOIN scored USING (catalogid, modifierid)
WHERE score >= 70
WINDOW w AS (PARTITION BY locationid, catalogid, modifierid ORDER BY score DESC, menuitemid
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER w = 1
