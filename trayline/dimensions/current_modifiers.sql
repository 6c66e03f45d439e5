-- The current row of each modifier.
SELECT * FROM modifier_feed
QUALIFY row_number() OVER (
    PARTITION BY modifierid ORDER BY sysinserttime DESC, modified_on DESC, modifiergroupid DESC) = 1
