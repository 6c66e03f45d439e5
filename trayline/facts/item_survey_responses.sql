-- Invitations to known surveys, with their first answers.
SELECT locationid, transactionheaderid, surveyid, itemid, surveytransid, rating AS itemrating,
    coalesce(surveytransstatus = '2', false) AS is_responded, completed_at,
    strftime(timezone(coalesce(tz, 'America/New_York'), timezone('UTC', coalesce(completed_at, issued_at))),
        '%Y%m%d%H')::int
        AS dateid
FROM survey_invitations
SEMI JOIN dim_survey USING (organizationid, surveyid)
LEFT JOIN edited_answers USING (locationid, transactionheaderid, surveyid, itemid)
LEFT JOIN zones USING (locationid)
QUALIFY row_number() OVER (
    PARTITION BY locationid, transactionheaderid, surveyid, itemid ORDER BY syscosmosts, surveytransid) = 1
