-- Every live location on every trading day.
WITH grid AS (
    SELECT DISTINCT locationid, organizationid,
        unnest((SELECT list(DISTINCT businessdate) FROM fact_orders)) AS businessdate
    FROM install_base WHERE is_live AND NOT is_kiosk_deleted AND NOT is_test_kiosk
), per_order AS (
    SELECT locationid, transactionheaderid, sum(itemquantity) AS quantity,
        sum(itemquantity * itemunitprice::decimal(22,3)) AS price,
        count(*) FILTER (trim(upselllevel) ILIKE 'item') AS at_item,
        count(*) FILTER (trim(upselllevel) ILIKE 'order') AS at_order,
        count(*) - count(nullif(trim(upselllevel), '')) AS not_upsold
    FROM fact_order_lines GROUP BY ALL
)
SELECT locationid, businessdate, organizationid, count(transactionheaderid) AS total_transactions,
    ifnull(sum(numberofitems), 0)::bigint AS total_items, ifnull(sum(numberofpayments), 0)::bigint AS total_payments,
    ifnull(sum(ordersubtotal), 0)::decimal(22,3) AS total_subtotal,
    ifnull(sum(ordertotal), 0)::decimal(22,3) AS total_sales,
    ifnull(sum(ordertax), 0)::decimal(22,3) AS total_tax, ifnull(sum(ordertip), 0)::decimal(22,3) AS total_tip,
    ifnull(sum(quantity), 0)::bigint AS total_itemquantity, ifnull(sum(price), 0)::decimal(22,3) AS total_itemprice,
    ifnull(sum(at_item), 0)::bigint AS upsell_item_count, ifnull(sum(at_order), 0)::bigint AS upsell_order_count,
    ifnull(sum(not_upsold), 0)::bigint AS upsell_blank_count
FROM grid LEFT JOIN fact_orders USING (locationid, businessdate)
LEFT JOIN per_order USING (locationid, transactionheaderid)
WHERE businessdate IS NOT NULL GROUP BY locationid, businessdate, organizationid
