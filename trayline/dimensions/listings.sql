-- The current row of each item in a category at a location.
SELECT * FROM menu_feed WHERE menuitemid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY locationid, categoryid, menuitemid ORDER BY sysinserttime DESC, mapping_modified_on DESC) = 1
