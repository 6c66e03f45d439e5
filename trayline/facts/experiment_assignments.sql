-- The newest A/B test assignment of each session.
SELECT token AS ordersessionid, try_cast(payload ->> 'abTestId' AS bigint) AS abtestid,
    payload ->> 'experimentId' AS experimentid, payload ->> 'variantId' AS variantid
FROM kiosk_events
WHERE eventcategory = 'ABTest' AND eventtype = 'Assigned' AND token <> '' AND abtestid IS NOT NULL
QUALIFY recency = max(recency) OVER (PARTITION BY token)
