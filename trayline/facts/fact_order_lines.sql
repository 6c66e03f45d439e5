-- Items, combos and combo components of each order.
SELECT * EXCLUDE (upsell, spelling) FROM sourced_lines
