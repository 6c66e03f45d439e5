-- One row per row that the first delivery of each document puts into a staging table.
WITH first_deliveries AS (
    SELECT *, struct_pack(locationid, id, bronze_folderpath, syscosmosts, istestorder) AS origin FROM order_docs
    QUALIFY row_number() OVER (PARTITION BY locationid, id ORDER BY bronze_folderpath) = 1
), placed AS (
    SELECT * FROM first_deliveries WHERE doctype = 'order-placed'
), parts AS (
    SELECT origin, 'header' AS entity, totals.total AS amount FROM placed
    UNION ALL SELECT origin, 'payment', p.amount FROM placed, unnest(paymentdetails) t(p) WHERE p IS NOT NULL
    UNION ALL SELECT origin, 'item', i.totalPrice FROM placed, unnest(orderitems) t(i) WHERE i IS NOT NULL
    UNION ALL SELECT origin, 'item_modifier', o.price
        FROM placed, unnest(orderitems) t(i), unnest(i.options) u(o) WHERE o IS NOT NULL
    UNION ALL SELECT origin, 'combo_component', s.item.totalPrice
        FROM placed, unnest(combos) t(c), unnest(c.componentSelections) u(s) WHERE s IS NOT NULL
    UNION ALL SELECT origin, 'prompt', NULL FROM placed, unnest(upsellinformation.upsellPrompt) t(p) WHERE p IS NOT NULL
    UNION ALL SELECT origin, 'modifier_session', NULL FROM placed
    UNION ALL SELECT origin, 'impression', NULL
        FROM placed, unnest(upsellinformation.modifierImpressions) t(i), unnest(i.recommendations) u(r)
        WHERE r IS NOT NULL
    UNION ALL SELECT origin, 'interaction', NULL
        FROM placed, unnest(upsellinformation.modifierInteractions) t(a) WHERE a IS NOT NULL
    UNION ALL SELECT origin, 'refund', refundedamount
        FROM first_deliveries WHERE doctype IN ('order-refund-amount', 'order-refund-transaction')
)
SELECT origin.*, entity, amount FROM parts
