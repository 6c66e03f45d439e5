-- The current name of each category at a location.
SELECT locationid, categoryid, categoryname FROM menu_feed
QUALIFY row_number() OVER (
    PARTITION BY locationid, categoryid ORDER BY sysinserttime DESC, mapping_modified_on DESC, menuitemid DESC) = 1
