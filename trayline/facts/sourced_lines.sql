-- Items, combos and combo components of each order, with their upsell source.
WITH candidates AS (
    SELECT locationid, transactionheaderid, coalesce(i.orderItemId, i.itemSessionId, i.menuItemId) AS itemid,
        i.name AS itemname, 'item' AS itemtype, i.menuItemId AS menuitemid, NULL AS comboid, i.categoryId AS categoryid,
        i.itemSessionId AS itemsessionid, i.quantity AS itemquantity, i.unitPrice AS itemunitprice,
        i.upsellSource AS upsell, [1, n] AS precedence
    FROM kept_documents, unnest(orderitems) WITH ORDINALITY t(i, n) WHERE i IS NOT NULL
    UNION ALL
    SELECT locationid, transactionheaderid, c.orderItemId, c.name, 'combo', NULL, c.comboId, NULL, c.itemSessionId,
        c.quantity, (c.unitPriceCents * 0.01)::decimal(12,3), c.upsellSource, [2, n]
    FROM kept_documents, unnest(combos) WITH ORDINALITY t(c, n) WHERE list_count(c.componentSelections) > 0
    UNION ALL
    SELECT locationid, transactionheaderid, s.item.orderItemId, s.item.name, 'combocomponent', s.item.menuItemId,
        c.comboId, NULL, s.item.itemSessionId, s.item.quantity, s.item.unitPrice, s.item.upsellSource,
        [3, n, m]
    FROM kept_documents, unnest(combos) WITH ORDINALITY t(c, n), unnest(c.componentSelections) WITH ORDINALITY u(s, m)
    WHERE s.item.name IS NOT NULL AND s.item.orderItemId IS NOT NULL
)
SELECT * EXCLUDE (precedence), upsell.upsellLevelType AS spelling,
    CASE WHEN regexp_full_match(spelling, 'ai-?item', 'i') THEN 'AI-Item'
        WHEN regexp_full_match(spelling, 'ai(-?order)?', 'i') THEN 'AI-Order' ELSE spelling END AS upselllevel
FROM candidates
QUALIFY row_number() OVER (PARTITION BY locationid, transactionheaderid, itemid, itemname ORDER BY precedence) = 1
