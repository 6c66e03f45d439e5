-- Menu items as of their last load, with the loads that inserted and last changed them.
WITH loads AS (
    SELECT menuitemid, sysinserttime,
        struct_pack(catalogid, menuitemname, entitytype, item_class_type, itemunitprice, calories,
            is_item_active, is_item_deleted) AS state
    FROM menu_feed WHERE menuitemid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY menuitemid, sysinserttime
        ORDER BY item_modified_on DESC, mapping_modified_on DESC, locationid DESC, categoryid DESC) = 1
), compared AS (
    SELECT *, to_json(state) <> lag(to_json(state)) OVER (PARTITION BY menuitemid ORDER BY sysinserttime) AS differs
    FROM loads
), members AS (
    SELECT menuitemid, arg_max(state, sysinserttime) AS state,
        min(sysinserttime) AS inserted_at, max(sysinserttime) FILTER (differs) AS updated_at
    FROM compared GROUP BY ALL
)
SELECT menuitemid, row_number() OVER (ORDER BY inserted_at, menuitemid) AS item_key, state.*, inserted_at, updated_at
FROM members
