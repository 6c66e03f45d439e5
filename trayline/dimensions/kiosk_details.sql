-- One settings row per location with a kiosk list.
WITH entries AS (
    SELECT ownerid, feed, unnest(CASE
        WHEN feed = 'kiosk_config' AND is_newest THEN doc ->> '$.orderTypes.options.*.label'
        WHEN feed = 'kiosk_appearance' AND is_newest THEN json_keys(doc, '$.textOverrides.strings')
        WHEN feed = 'pos_provider' THEN [regexp_replace(doc ->> 'provider', '^pid-', '', 'i')]
        WHEN feed = 'payment_provider' THEN [regexp_replace(doc ->> 'provider', '^payment-integration-', '', 'i')]
        WHEN feed = 'loyalty_provider' THEN [doc ->> 'provider'] END) AS entry
    FROM settings_documents
), lists AS (
    SELECT ownerid, feed, string_agg(DISTINCT entry, ',' ORDER BY entry) AS joined FROM entries WHERE entry <> ''
    GROUP BY ALL
), by_owner AS (
    SELECT ownerid,
        max(joined) FILTER (feed = 'kiosk_config') AS order_type_labels,
        max(joined) FILTER (feed = 'kiosk_appearance') AS languages,
        max(joined) FILTER (feed = 'pos_provider') AS pos_providers,
        max(joined) FILTER (feed = 'payment_provider') AS payment_providers,
        max(joined) FILTER (feed = 'loyalty_provider') AS loyalty_providers
    FROM lists GROUP BY ownerid
)
SELECT k.ownerid AS locationid, len(json_keys(k.doc))::int AS kiosk_count,
    try_cast(c.doc ->> 'roundUpForCharity' AS boolean) AS roundupforcharity,
    try_cast(c.doc ->> '$.tipsSettings.enableTips' AS boolean) AS tips_enabled,
    b.* EXCLUDE (ownerid)
FROM settings_documents k
LEFT JOIN (SELECT * FROM settings_documents WHERE feed = 'kiosk_config' AND is_newest) c ON c.ownerid = k.ownerid
LEFT JOIN by_owner b ON b.ownerid = k.ownerid
WHERE k.feed = 'kiosks' AND k.is_newest AND k.ownerid IS NOT NULL
