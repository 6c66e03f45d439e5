-- Each location's ten best sellers per daypart.
SELECT locationid, daypart, productid, organizationid, if(min(l.itemtype) = 'item', 'item', 'combo') AS itemtype,
    count(*) AS selection_count,
    (row_number() OVER (PARTITION BY locationid, daypart ORDER BY count(*) DESC, productid))::int AS item_rank
FROM daypart_lines l JOIN owners USING (locationid)
GROUP BY locationid, daypart, productid, organizationid
QUALIFY item_rank <= 10
