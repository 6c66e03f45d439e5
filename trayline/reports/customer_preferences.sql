-- Each customer's ten most ordered products per location and daypart.
SELECT frequentcustomerid, locationid, daypart, productid, organizationid,
    if(min(l.itemtype) = 'item', 'item', 'combo') AS itemtype, count(*) AS selection_count,
    (row_number() OVER (PARTITION BY frequentcustomerid, locationid, daypart ORDER BY count(*) DESC, productid))::int
        AS item_rank
FROM daypart_lines l JOIN current_customers USING (frequentcustomerid)
GROUP BY frequentcustomerid, locationid, daypart, productid, organizationid
QUALIFY item_rank <= 10
