-- The current row of each menu item.
SELECT * EXCLUDE (locationid, categoryid, categoryname) FROM menu_feed WHERE menuitemid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY menuitemid
    ORDER BY sysinserttime DESC, item_modified_on DESC, mapping_modified_on DESC, locationid DESC, categoryid DESC) = 1
