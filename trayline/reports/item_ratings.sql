-- The survey ratings of each menu item.
WITH rated AS (
    SELECT *, if(regexp_full_match(trim(itemrating), '[0-9]{1,9}'), try_cast(itemrating AS bigint), NULL) AS stars
    FROM item_survey_responses
)
SELECT menuitemid, menuitemname, count(*) AS rating_count, count(*) FILTER (is_responded) AS answered_count,
    (round(sum(stars) * 100 / count(stars)) / 100)::decimal(12,2) AS average_rating
FROM rated JOIN menu_items ON menuitemid = itemid GROUP BY menuitemid, menuitemname
