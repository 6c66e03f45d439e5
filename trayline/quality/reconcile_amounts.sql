-- Charged against itemised amounts per location.
WITH sides AS (
    SELECT locationid, totals.total - (totals.tip + totals.serviceCharge + totals.charityAmount) AS charged,
        totals.subTotal + totals.tax - (totals.discount + totals.reward) AS itemised
    FROM kept_documents
)
SELECT locationid, organizationid, count(*) AS order_count,
    sum(charged)::decimal(22,3) AS charged_sum, sum(itemised)::decimal(22,3) AS itemised_sum,
    count(*) - count(charged - itemised) AS incomplete_orders,
    count(*) FILTER (charged <> itemised) AS mismatched_orders,
    coalesce(charged_sum = itemised_sum, false) AS balanced
FROM sides JOIN owners USING (locationid) GROUP BY locationid, organizationid
