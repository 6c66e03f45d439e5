-- The orders that were shown modifier impressions, with the lengths of their lists.
SELECT locationid, transactionheaderid, o.orderid, o.businessdate, orderdatelocal,
    list_count(upsellinformation.modifierImpressions)::int AS impression_count,
    coalesce(list_count(upsellinformation.modifierInteractions), 0)::int AS interaction_count
FROM fact_orders o JOIN kept_documents USING (locationid, transactionheaderid)
WHERE impression_count > 0
