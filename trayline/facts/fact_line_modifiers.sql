-- The options bought with each item.
WITH bought AS (
    SELECT locationid, transactionheaderid, i.orderItemId AS itemid, o.modifierGroupId AS modifiergroupid,
        o.modifierId AS modifierid, i.menuItemId AS menuitemid, o.name AS modifiername,
        coalesce(o.quantity, 1) AS modifierquantity, o.price AS modifierprice, o.freeQuantity AS freequantity
    FROM kept_documents, unnest(orderitems) WITH ORDINALITY t(i, n), unnest(i.options) WITH ORDINALITY u(o, m)
    WHERE itemid IS NOT NULL AND modifiergroupid IS NOT NULL AND modifierid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY locationid, transactionheaderid, itemid, modifiergroupid, modifierid ORDER BY n, m) = 1
)
SELECT bought.*, orderid, businessdate FROM bought JOIN fact_orders USING (locationid, transactionheaderid)
