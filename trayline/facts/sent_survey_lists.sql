-- The newest survey sent in each session, with its non-blank survey and item ids.
WITH sent AS (
    SELECT *,
        if(json_type(payload, '$.surveyIds') = 'ARRAY', payload ->> '$.surveyIds[*]',
            split(payload ->> 'surveyIds', ',')) AS survey_texts,
        if(json_type(payload, '$.itemId') = 'ARRAY', payload ->> '$.itemId[*]',
            split(payload ->> 'itemId', ',')) AS item_texts
    FROM kiosk_events WHERE eventcategory = 'Survey' AND eventtype = 'Sent' AND token <> ''
    QUALIFY recency = max(recency) OVER (PARTITION BY locationid, token)
)
SELECT locationid, token AS ordersessionid, payload ->> 'orderId' AS transactionheaderid, instant AS issued_at, recency,
    [trim(x) FOR x IN survey_texts IF trim(x) <> ''] AS surveys, [trim(x) FOR x IN item_texts IF trim(x) <> ''] AS items
FROM sent
