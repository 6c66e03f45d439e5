-- The current row of each modifier group.
SELECT * FROM modifier_feed
QUALIFY row_number() OVER (
    PARTITION BY modifiergroupid ORDER BY sysinserttime DESC, modified_on DESC, modifierid DESC) = 1
