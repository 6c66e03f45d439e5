-- Loyalty accounts as of their last load, with the loads that inserted and last changed them.
WITH loads AS (
    SELECT frequentcustomerid, sysinserttime,
        struct_pack(organizationid, firstname, lastname, email, phone, loyaltysource, ordercount) AS state
    FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY frequentcustomerid, sysinserttime ORDER BY syscosmosts DESC) = 1
), compared AS (
    SELECT *, to_json(state) <> lag(to_json(state)) OVER (PARTITION BY frequentcustomerid ORDER BY sysinserttime)
        AS differs
    FROM loads
), members AS (
    SELECT frequentcustomerid, arg_max(state, sysinserttime) AS state,
        min(sysinserttime) AS inserted_at, max(sysinserttime) FILTER (differs) AS updated_at
    FROM compared GROUP BY ALL
)
SELECT frequentcustomerid, row_number() OVER (ORDER BY inserted_at, frequentcustomerid) AS customerkey,
    state.*, inserted_at, updated_at
FROM members
