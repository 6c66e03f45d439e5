-- Every delivery of a screen event, with its payload's fields.
SELECT *, nullif(trim(payload ->> 'view'), '') AS viewname,
    coalesce(nullif(trim(payload ->> 'element'), ''), 'None') AS elementname,
    nullif(trim(payload ->> 'elementId'), '') AS element_id
FROM identified_events
WHERE eventmodule = 'kiosk' AND eventcategory IN ('insight', 'Order', 'StoreTiming', 'BusinessHours', 'Session')
