-- Recorded modifier actions beside what was bought.
WITH actions AS (
    SELECT locationid, transactionheaderid, a.modifierGroupId AS modifiergroupid, a.modifierId AS modifierid,
        a.action AS modifier_action, a.recordedAt AS recorded_at, a.itemId AS menuitemid,
        a.selectionType AS selection_type
    FROM kept_documents, unnest(upsellinformation.modifierInteractions) WITH ORDINALITY t(a, n) WHERE a IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY locationid, transactionheaderid, modifiergroupid, modifierid, modifier_action, recorded_at
        ORDER BY n) = 1
)
SELECT locationid, transactionheaderid, modifiergroupid, modifierid, modifier_action, recorded_at,
    itemid AS orderitemid,
    menuitemid, selection_type, modifierquantity, modifierprice, 5 AS sourceid
FROM actions LEFT JOIN fact_line_modifiers USING (locationid, transactionheaderid, menuitemid, modifiergroupid,
    modifierid)
