-- The survey sent in each session, with its lists as text.
SELECT locationid, ordersessionid, transactionheaderid,
    list_aggregate(list_sort(list_distinct(surveys)), 'string_agg') AS surveyids,
    list_aggregate(list_sort(list_distinct(items)), 'string_agg') AS itemids, issued_at
FROM sent_survey_lists
