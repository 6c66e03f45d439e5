-- Every delivery of a failed order submission.
SELECT * FROM device_events
WHERE locationid IS NOT NULL
    AND lower(concat_ws('/', application, eventmodule, severity, eventcategory, eventtype))
        = 'nge/connector/critical/order/ordersubmitresponse'
