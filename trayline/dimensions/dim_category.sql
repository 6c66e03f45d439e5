-- Categories as of their last load, with the loads that inserted and last renamed them.
WITH loads AS (
    SELECT * FROM menu_feed
    QUALIFY row_number() OVER (
        PARTITION BY locationid, categoryid, sysinserttime ORDER BY mapping_modified_on DESC, menuitemid DESC) = 1
), compared AS (
    SELECT *, row_number() OVER w > 1 AND categoryname IS DISTINCT FROM (lag(categoryname) OVER w) AS differs
    FROM loads WINDOW w AS (PARTITION BY locationid, categoryid ORDER BY sysinserttime)
)
SELECT locationid, categoryid, row_number() OVER (ORDER BY min(sysinserttime), locationid, categoryid) AS category_key,
    arg_max_null(categoryname, sysinserttime) AS categoryname,
    min(sysinserttime) AS inserted_at, max(sysinserttime) FILTER (differs) AS updated_at
FROM compared GROUP BY locationid, categoryid
