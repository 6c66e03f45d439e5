-- Each survey answer in its last edited form.
SELECT *, orderid AS transactionheaderid,
    coalesce(iso_time(surveycompletedtimestamp), make_timestamp(syscosmosts * 1000000)) AS completed_at
FROM survey_responses
QUALIFY row_number() OVER (PARTITION BY surveytransid, itemid ORDER BY syscosmosts DESC) = 1
