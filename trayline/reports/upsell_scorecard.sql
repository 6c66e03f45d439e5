-- Monthly gross, upsell and paid-modifier revenue of the locations that sell modifiers.
WITH upsold AS (
    SELECT locationid, transactionheaderid, sum(itemquantity * itemunitprice::decimal(22,3)) AS upsell
    FROM fact_order_lines WHERE upselllevel IS NOT NULL GROUP BY ALL
), premiums AS (
    SELECT locationid, transactionheaderid, sum(modifierquantity * modifierprice::decimal(22,3)) AS premium
    FROM interaction_features WHERE modifierprice > 0 GROUP BY ALL
)
SELECT locationid, date_trunc('month', businessdate)::date AS period_start, organizationid,
    count(*) AS total_transactions,
    coalesce(sum(ordersubtotal), 0)::decimal(22,3) AS gross_sales,
    coalesce(sum(upsell), 0)::decimal(22,3) AS upsell_total,
    coalesce(sum(premium), 0)::decimal(22,3) AS premium_modifier_total,
    (upsell_total + premium_modifier_total)::decimal(22,3) AS total_upsell_plus_premium
FROM fact_orders JOIN owners USING (locationid)
LEFT JOIN upsold USING (locationid, transactionheaderid)
LEFT JOIN premiums USING (locationid, transactionheaderid)
WHERE businessdate IS NOT NULL AND locationid IN (SELECT locationid FROM interaction_features)
GROUP BY locationid, period_start, organizationid
