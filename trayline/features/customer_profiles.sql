-- Each account's spend, favourites and offer history at its own organisation.
WITH own_orders AS (
    SELECT locationid, transactionheaderid, frequentcustomerid, ordertotal
    FROM fact_orders JOIN owners USING (locationid) JOIN current_customers USING (frequentcustomerid, organizationid)
), bought AS (
    SELECT frequentcustomerid, locationid, menuitemid
    FROM own_orders JOIN fact_order_lines USING (locationid, transactionheaderid)
    SEMI JOIN menu_items USING (menuitemid)
), entries AS (
    SELECT frequentcustomerid, 'overall' AS list, [menuitemid] AS ids, count(*) AS n, n::varchar AS numbers
    FROM bought GROUP BY frequentcustomerid, menuitemid
    UNION ALL
    SELECT frequentcustomerid, 'local', [locationid, menuitemid], count(*), count(*)::varchar FROM bought GROUP BY ALL
    UNION ALL
    SELECT frequentcustomerid, 'offers', [offereditem], count(selecteditem), count(*) || ':' || count(selecteditem)
    FROM own_orders JOIN offer_analysis USING (locationid, transactionheaderid)
    WHERE offereditem IN (SELECT menuitemid FROM menu_items) GROUP BY ALL
), lists AS (
    SELECT frequentcustomerid, list,
        string_agg(array_to_string(ids, ':') || ':' || numbers, ',' ORDER BY n DESC, ids) AS joined
    FROM entries GROUP BY ALL
), accounts AS (
    SELECT frequentcustomerid, organizationid, count(transactionheaderid) AS lifetime_orders,
        coalesce(sum(ordertotal), 0)::decimal(22,3) AS amountspent,
        (round(amountspent * 1000 / greatest(ordercount, 1)) / 1000)::decimal(22,3) AS avg_amount_spent
    FROM current_customers LEFT JOIN own_orders USING (frequentcustomerid)
    WHERE organizationid IN (SELECT organizationid FROM owners) GROUP BY frequentcustomerid, organizationid, ordercount
)
SELECT accounts.*, max(joined) FILTER (list = 'overall') AS favourites,
    max(joined) FILTER (list = 'local') AS location_favourites, max(joined) FILTER (list = 'offers') AS offer_history
FROM accounts LEFT JOIN lists USING (frequentcustomerid) GROUP BY ALL
