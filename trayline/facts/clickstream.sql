-- The deduplicated screen actions at known locations.
WITH winners AS (
    SELECT * FROM screen_events WHERE locationid IN (SELECT id FROM org_feed)
    QUALIFY row_number() OVER (
        PARTITION BY locationid, eventtoken, eventcategory, eventtype, eventinstant
        ORDER BY syscosmosticks DESC, recency DESC) = 1
), session_types AS (
    SELECT locationid, ordersessionid AS eventtoken, arg_min_null(ordertypeid, transactionheaderid) AS ordertypeid
    FROM fact_orders GROUP BY locationid, ordersessionid
)
SELECT locationid, eventtoken, eventcategory, eventtype, eventinstant, deviceid, dateid, viewname, elementname,
    coalesce(element_id, 'None') AS sourceelementid, nullif(trim(payload ->> 'itemSessionId'), '') AS itemsessionid,
    try_cast(payload ->> 'quantity' AS int) AS quantity, ordertypeid, v.member_key AS view_key,
    e.member_key AS element_key
FROM winners
LEFT JOIN session_types USING (locationid, eventtoken)
LEFT JOIN (SELECT * FROM dim_ui_members WHERE kind = 'view') v ON v.member_name = viewname
LEFT JOIN dim_ui_members e ON e.member_name = elementname AND e.sourceelementid = coalesce(element_id, 'None')
WHERE eventdata <> ''
