-- Listings classed by their category names.
WITH classed AS (
    SELECT locationid, categoryid, menuitemid, categoryname, CASE
        WHEN coalesce(categoryname, '') = '' THEN 0
        WHEN regexp_matches(categoryname, 'beverage', 'i') THEN 3
        WHEN regexp_matches(categoryname, 'sauce|extra', 'i') THEN 6
        WHEN regexp_matches(categoryname, 'fixin', 'i') THEN 2
        WHEN regexp_matches(categoryname, 'sweet', 'i') THEN 4
        WHEN regexp_matches(categoryname,
            'biscuit.*meal|boneless.*chicken|family.*meal|dinner|tender.*platter|kid.*meal', 'is') THEN 5
        WHEN regexp_matches(categoryname,
            'limited.*time.*menu|bo.*favorites|sandwich|biscuits|individual|regional.*favorites|salad', 'is') THEN 1
        END AS item_class_type
    FROM listings
)
SELECT *, ['Undefined', 'Main', 'Side', 'Drink', 'Dessert', 'Meal', 'Other'][item_class_type + 1] AS item_class
FROM classed
