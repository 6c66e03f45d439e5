-- Answers about a visit, and skipped surveys.
WITH skips AS (
    SELECT locationid, token AS ordersessionid, coalesce(instant, make_timestamp(syscosmosts * 1000000)) AS completed_at
    FROM kiosk_events
    WHERE eventmodule = 'kiosk' AND eventcategory = 'Survey' AND eventtype = 'SurveySkipped' AND token <> ''
    QUALIFY recency = max(recency) OVER (PARTITION BY locationid, token)
), visits AS (
    SELECT 1 AS sourceid, locationid, transactionheaderid, surveytransid, surveyid, rating AS surveyrating,
        coalesce(surveytype, if(regexp_full_match(rating, '[0-9]+'), 1, 2)) AS surveytype, completed_at
    FROM edited_answers JOIN owners USING (locationid)
    SEMI JOIN fact_orders USING (locationid, transactionheaderid)
    SEMI JOIN dim_survey USING (organizationid, surveyid)
    WHERE itemid IS NULL
    UNION ALL BY NAME
    SELECT 2 AS sourceid, locationid, transactionheaderid, completed_at
    FROM skips JOIN fact_orders USING (locationid, ordersessionid)
)
SELECT sourceid, locationid, transactionheaderid, surveytransid, surveyid, organizationid, surveyrating, surveytype,
    completed_at, timezone(coalesce(tz, 'America/New_York'), timezone('UTC', completed_at)) AS completed_local,
    strftime(completed_local, '%Y%m%d%H')::int AS dateid
FROM visits LEFT JOIN owners USING (locationid) LEFT JOIN zones USING (locationid)
