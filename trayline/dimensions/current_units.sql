-- The current row of every organisation and location.
SELECT * FROM org_feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sysinserttime DESC, modifiedon DESC) = 1
