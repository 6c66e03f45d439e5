-- When each session first viewed the checkout, per device and hour.
SELECT companyid, locationid, eventtoken, deviceid, dateid, min(iso_time(eventinstant)) AS first_instant
FROM fact_events
WHERE application = 'nge' AND eventmodule = 'kiosk' AND eventcategory = 'Checkout' AND eventtype = 'Viewed'
    AND dateid IS NOT NULL
GROUP BY ALL
