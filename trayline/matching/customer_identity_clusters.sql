-- Clusters of accounts, from the full transitive closure of shared contacts.
WITH RECURSIVE contacts AS (
    SELECT frequentcustomerid AS id, organizationid, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
        unnest([if(digits = '' OR digits LIKE '%0000000', NULL, 'phone ' || digits),
            'email ' || nullif(lower(trim(email)), '')]) AS contact
    FROM current_customers
), links AS (
    SELECT a.id, b.id AS neighbour FROM contacts a JOIN contacts b USING (organizationid, contact)
), reach AS (
    SELECT frequentcustomerid, frequentcustomerid AS id FROM current_customers
    UNION
    SELECT frequentcustomerid, neighbour FROM reach JOIN links USING (id)
)
SELECT r.frequentcustomerid, organizationid, min(id) AS cluster_id, count(*) AS cluster_size,
    sum(ordercount)::bigint AS cluster_ordercount
FROM reach r JOIN current_customers c ON c.frequentcustomerid = id GROUP BY ALL
