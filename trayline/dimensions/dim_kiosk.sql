-- Kiosks as of their last load, with the loads that inserted and last changed them.
WITH loads AS (
    SELECT locationid, kioskid, sysinserttime,
        struct_pack(kioskname, appversion, istestkiosk, devicetype := coalesce(devicetype, 'kiosk'),
            devicecreatedon, devicedeletedon) AS state
    FROM kiosk_feed
    QUALIFY row_number() OVER (PARTITION BY locationid, kioskid, sysinserttime ORDER BY devicecreatedon DESC) = 1
), compared AS (
    SELECT *, to_json(state) <> lag(to_json(state)) OVER (PARTITION BY locationid, kioskid ORDER BY sysinserttime)
        AS differs
    FROM loads
), members AS (
    SELECT locationid, kioskid, arg_max(state, sysinserttime) AS state,
        min(sysinserttime) AS inserted_at, max(sysinserttime) FILTER (differs) AS updated_at
    FROM compared GROUP BY ALL
)
SELECT locationid, kioskid, row_number() OVER (ORDER BY inserted_at, locationid, kioskid) AS kiosk_key,
    state.*, inserted_at, updated_at
FROM members
