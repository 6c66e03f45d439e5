-- The current row of each loyalty account.
SELECT * FROM customer_feed
QUALIFY row_number() OVER (PARTITION BY frequentcustomerid ORDER BY sysinserttime DESC, syscosmosts DESC) = 1
