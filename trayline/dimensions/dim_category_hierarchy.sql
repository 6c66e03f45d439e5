-- Listings as of their last load, with the loads that inserted and last changed them.
WITH loads AS (
    SELECT locationid, categoryid, menuitemid, sysinserttime,
        struct_pack(catalogid, categoryname, menuitemname) AS state
    FROM menu_feed WHERE menuitemid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY locationid, categoryid, menuitemid, sysinserttime ORDER BY mapping_modified_on DESC) = 1
), compared AS (
    SELECT *, to_json(state) <> lag(to_json(state)) OVER (
        PARTITION BY locationid, categoryid, menuitemid ORDER BY sysinserttime) AS differs
    FROM loads
), members AS (
    SELECT locationid, categoryid, menuitemid, arg_max(state, sysinserttime) AS state,
        min(sysinserttime) AS inserted_at, max(sysinserttime) FILTER (differs) AS updated_at
    FROM compared GROUP BY ALL
)
SELECT locationid, categoryid, menuitemid, state.*, inserted_at, updated_at FROM members
