-- Catalogs as of their last load, with the loads that inserted and last renamed them.
WITH loads AS (
    SELECT * FROM menu_feed WHERE catalogid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY catalogid, sysinserttime
        ORDER BY mapping_modified_on DESC, locationid DESC, categoryid DESC, menuitemid DESC) = 1
), compared AS (
    SELECT *, row_number() OVER w > 1 AND catalogname IS DISTINCT FROM (lag(catalogname) OVER w) AS differs
    FROM loads WINDOW w AS (PARTITION BY catalogid ORDER BY sysinserttime)
)
SELECT catalogid, arg_max_null(catalogname, sysinserttime) AS catalogname,
    min(sysinserttime) AS inserted_at, max(sysinserttime) FILTER (differs) AS updated_at
FROM compared GROUP BY catalogid
