-- One invitation per order, survey and item.
WITH per_survey AS (
    SELECT *, unnest(surveys) AS surveyid
    FROM sent_survey_lists SEMI JOIN fact_orders USING (locationid, transactionheaderid)
), per_item AS (
    SELECT *, unnest(if(len(items) > 0, items, [NULL])) AS itemid FROM per_survey
)
SELECT locationid, transactionheaderid, surveyid, itemid, ordersessionid, organizationid, issued_at
FROM per_item LEFT JOIN owners USING (locationid)
QUALIFY row_number() OVER (PARTITION BY locationid, transactionheaderid, surveyid, itemid ORDER BY recency DESC) = 1
