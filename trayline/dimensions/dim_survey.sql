-- The last modified version of each survey.
WITH versions AS (
    SELECT *, doc ->> 'modifiedOn' AS modified_text FROM settings_documents
    WHERE feed = 'survey' AND ownerid IS NOT NULL
), newest AS (
    SELECT *, iso_time(modified_text) AS modified_on FROM versions
    QUALIFY row_number() OVER (PARTITION BY ownerid, docid ORDER BY modified_on DESC, syscosmosts DESC) = 1
)
SELECT ownerid AS organizationid, docid AS surveyid, row_number() OVER (ORDER BY ownerid, docid) AS surveykey,
    doc ->> 'name' AS surveyname, try_cast(doc ->> 'surveyType' AS int) AS surveytype,
    try_cast(doc ->> 'isDeleted' AS boolean) AS is_deleted, modified_on
FROM newest
