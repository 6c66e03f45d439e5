-- How often each offer was made and taken.
SELECT offereditem, menuitemname, count(*) AS times_offered, count(selecteditem) AS times_selected,
    sum(quantity)::bigint AS quantity_selected, times_selected / times_offered AS conversion
FROM offer_analysis LEFT JOIN menu_items ON menuitemid = offereditem
GROUP BY offereditem, menuitemname
