-- Each prompt as left by the last delivery that found it unconverted.
WITH delivered AS (
    SELECT locationid, id AS transactionheaderid, p.promptId AS recommendationid, bronze_folderpath, syscosmosts,
        p.promptTime AS time_text, p.offeredItems AS offered, p.selectedItems AS selected,
        coalesce(list_count(p.selectedItems), 0) > 0 AS isconverted
    FROM order_docs, unnest(upsellinformation.upsellPrompt) WITH ORDINALITY t(p, n)
    WHERE doctype = 'order-placed' AND locationid IS NOT NULL AND istestorder IS NOT TRUE
        AND p.promptId IS NOT NULL AND p.offeredItems IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY locationid, id, bronze_folderpath, p.promptId ORDER BY n) = 1
), applied AS (
    SELECT * REPLACE (first_value(time_text) OVER w AS time_text, first_value(offered) OVER w AS offered)
    FROM delivered
    WINDOW w AS (PARTITION BY locationid, transactionheaderid, recommendationid ORDER BY bronze_folderpath)
    QUALIFY sum(isconverted::int) OVER w = isconverted::int
)
SELECT locationid, transactionheaderid, recommendationid, iso_time(time_text) AS prompttime,
    [entry FOR entry IN offered IF entry IS NOT NULL] AS offered,
    [entry FOR entry IN selected IF entry IS NOT NULL] AS selected, isconverted, syscosmosts
FROM applied
QUALIFY row_number() OVER (
    PARTITION BY locationid, transactionheaderid, recommendationid ORDER BY bronze_folderpath DESC) = 1
