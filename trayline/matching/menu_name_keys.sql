-- The normalized text and key of every item and modifier name.
WITH named(kind, catalogid, id, name) AS (
    SELECT 'item', catalogid, menuitemid, menuitemname FROM menu_items
    UNION ALL SELECT 'modifier', catalogid, modifierid, modifiername FROM current_modifiers
)
SELECT named.*, if(name IS NULL, NULL, coalesce(plain, '')) AS name_text,
    if(name IS NULL, NULL, coalesce(f.name_key, '')) AS name_key
FROM named LEFT JOIN name_forms f USING (name)
