-- What each load does to each dimension. `place` 1 is the row that counts for a member within a load.
WITH candidates(dimension, member, state, sysinserttime, place) AS (
    SELECT 'catalog', [catalogid], json_array(catalogname), sysinserttime, row_number() OVER (
        PARTITION BY sysinserttime, catalogid
        ORDER BY mapping_modified_on DESC, locationid DESC, categoryid DESC, menuitemid DESC)
    FROM menu_feed
    UNION ALL
    SELECT 'category', [locationid, categoryid], json_array(categoryname), sysinserttime, row_number() OVER (
        PARTITION BY sysinserttime, locationid, categoryid ORDER BY mapping_modified_on DESC, menuitemid DESC)
    FROM menu_feed
    UNION ALL
    SELECT 'category_hierarchy', [locationid, categoryid, menuitemid],
        json_array(catalogid, categoryname, menuitemname),
        sysinserttime, row_number() OVER (
            PARTITION BY sysinserttime, locationid, categoryid, menuitemid ORDER BY mapping_modified_on DESC)
    FROM menu_feed
    UNION ALL
    SELECT 'menu_item', [menuitemid],
        json_array(catalogid, menuitemname, entitytype, item_class_type, itemunitprice, calories, is_item_active,
            is_item_deleted),
        sysinserttime, row_number() OVER (
            PARTITION BY sysinserttime, menuitemid
            ORDER BY item_modified_on DESC, mapping_modified_on DESC, locationid DESC, categoryid DESC)
    FROM menu_feed
    UNION ALL
    SELECT 'modifier_group', [modifiergroupid], json_array(modifiergroupname, min_selection, max_selection),
        sysinserttime,
        row_number() OVER (PARTITION BY sysinserttime, modifiergroupid ORDER BY modified_on DESC, modifierid DESC)
    FROM modifier_feed
    UNION ALL
    SELECT 'modifier', [modifierid], json_array(modifiername, price, classification), sysinserttime,
        row_number() OVER (PARTITION BY sysinserttime, modifierid ORDER BY modified_on DESC, modifiergroupid DESC)
    FROM modifier_feed
    UNION ALL
    SELECT 'group_modifier', [modifiergroupid, modifierid], json_array(is_default), sysinserttime,
        row_number() OVER (PARTITION BY sysinserttime, modifiergroupid, modifierid ORDER BY modified_on DESC)
    FROM modifier_feed
    UNION ALL
    SELECT 'kiosk', [locationid, kioskid],
        json_array(kioskname, appversion, istestkiosk, coalesce(devicetype, 'kiosk'), devicecreatedon, devicedeletedon),
        sysinserttime, row_number() OVER (PARTITION BY sysinserttime, locationid, kioskid ORDER BY devicecreatedon DESC)
    FROM kiosk_feed
    UNION ALL
    SELECT 'customer', [frequentcustomerid],
        json_array(organizationid, firstname, lastname, email, phone, loyaltysource, ordercount),
        sysinserttime, row_number() OVER (PARTITION BY sysinserttime, frequentcustomerid ORDER BY syscosmosts DESC)
    FROM customer_feed
), compared AS (
    SELECT *, lag(state) OVER (PARTITION BY dimension, member ORDER BY sysinserttime) AS previous
    FROM candidates WHERE place = 1 AND list_count(member) = len(member)
)
SELECT dimension, sysinserttime, count(*) - count(previous) AS inserted, count(*) FILTER (state <> previous) AS updated,
    count(*) FILTER (state = previous) AS unchanged,
    (sum(count(*) - count(previous)) OVER (PARTITION BY dimension ORDER BY sysinserttime))::bigint AS members
FROM compared GROUP BY dimension, sysinserttime
