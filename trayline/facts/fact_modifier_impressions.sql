-- The modifiers recommended during each order.
WITH shown AS (
    SELECT locationid, transactionheaderid, i.itemId AS menuitemid, r.modifierId AS modifierid,
        r.position AS shown_position,
        i.parentModifierId AS parent_modifier_id, i.selectionType AS selection_type, i.nestingDepth AS nesting_depth,
        i.strategy, r.score, r.selected, r.preSelected AS pre_selected
    FROM kept_documents, unnest(upsellinformation.modifierImpressions) WITH ORDINALITY t(i, n),
        unnest(i.recommendations) WITH ORDINALITY u(r, m)
    WHERE modifierid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY locationid, transactionheaderid, menuitemid, modifierid, shown_position ORDER BY n, m) = 1
)
SELECT shown.*, orderid, businessdate, orderdatelocal, frequentcustomerid
FROM shown JOIN fact_orders USING (locationid, transactionheaderid)
