-- Every offer with the selections that answer it.
WITH offers AS (
    SELECT locationid, transactionheaderid, recommendationid, selected, isconverted, unnest(offered) AS o
    FROM prompt_lists
), tried AS (
    SELECT *, unnest(selected) AS s FROM offers
), pairs AS (
    SELECT * FROM tried WHERE o.itemId LIKE 'itm-%' AND s.itemId = o.itemId
    UNION ALL
    SELECT * FROM tried t WHERE o.itemId LIKE 'cat-%' AND EXISTS (
        SELECT 1 FROM listings l WHERE l.locationid = t.locationid AND categoryid = o.itemId AND menuitemid = s.itemId)
    UNION ALL
    SELECT *, NULL FROM offers
    WHERE (o.itemId LIKE 'cat-%' AND NOT isconverted)
        OR (o.itemId LIKE 'itm-%' AND list_contains([entry.itemId FOR entry IN selected], o.itemId) IS NOT TRUE)
), levels(spelling, level, upselltype) AS (
    SELECT unnest(spellings), level, upselltype FROM (VALUES
        (['item'], 'Item', 'Item Level Upsells'), (['order'], 'Order', 'Order Level Upsells'),
        (['aiitem', 'ai-item'], 'AI-Item', 'Smart Item Upsells'),
        (['ai', 'aiorder', 'ai-order'], 'AI-Order', 'Smart Order Upsells')) v(spellings, level, upselltype)
), group_names AS (
    SELECT docid, doc ->> 'name' AS upsellgroupname FROM settings_documents WHERE feed = 'upsell_group'
    QUALIFY row_number() OVER (PARTITION BY docid ORDER BY syscosmosts DESC, ownerid DESC) = 1
)
SELECT DISTINCT locationid, transactionheaderid, recommendationid, o.itemId AS offereditem, s.itemId AS selecteditem,
    coalesce(ol.level, o.upsellLevel) AS offered_level, coalesce(sl.level, s.upsellLevel) AS selected_level,
    coalesce(sl.upselltype, s.upsellLevel, ol.upselltype, o.upsellLevel) AS upselltype,
    coalesce(s.upsellGroupId, o.upsellGroupId) AS upsellgroupid, upsellgroupname,
    if(s.quantity ILIKE 'true', 1, try_cast(s.quantity AS int)) AS quantity
FROM pairs
LEFT JOIN levels ol ON ol.spelling = lower(o.upsellLevel)
LEFT JOIN levels sl ON sl.spelling = lower(s.upsellLevel)
LEFT JOIN group_names ON docid = coalesce(s.upsellGroupId, o.upsellGroupId)
