-- One wide row per registered kiosk in a location's kiosk list.
WITH listed AS (
    SELECT ownerid AS locationid, unnest(json_keys(doc)) AS kioskid, unnest(doc -> '$.*') AS entry
    FROM settings_documents WHERE feed = 'kiosks' AND is_newest
)
SELECT locationid, kioskid, organizationid,
    entry ->> 'name' AS kiosk_name,
    regexp_replace(entry ->> 'kioskHardwareId', '^kiosk-hardware-', '') AS hardware_id,
    entry ->> '$.deviceDetails.appVersion' AS software_version,
    CASE entry ->> 'kioskMode' WHEN '1' THEN 'Live' WHEN '2' THEN 'Demo' WHEN '3' THEN 'Test' END AS kiosk_mode,
    CASE entry ->> 'kioskActivation' WHEN '1' THEN 'Auto' WHEN '2' THEN 'Manual' END AS kiosk_activation,
    istestkiosk AS is_test_kiosk, devicedeletedon IS NOT NULL AS is_kiosk_deleted,
    CASE unitstatus WHEN 0 THEN 'Draft' WHEN 1 THEN 'Onboarding' WHEN 2 THEN 'Live' WHEN 3 THEN 'Cancelled' END
        AS location_status,
    pos_providers, order_type_labels, tips_enabled, languages,
    coalesce(location_status = 'Live' AND active AND kiosk_mode = 'Live', false) AS is_live
FROM listed
JOIN current_kiosks USING (locationid, kioskid)
JOIN owners USING (locationid)
JOIN kiosk_details USING (locationid)
JOIN current_units u ON u.id = listed.locationid
WHERE organizationid IN (SELECT id FROM org_feed)
