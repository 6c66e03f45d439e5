-- The last version of each answer, with the number of its other rows.
SELECT if(itemid IS NULL, 'visit', 'item') AS table_name, locationid, orderid, surveyid, surveytransid, itemid,
    rating, surveytransstatus, syscosmosts, count(*) OVER copies - 1 AS removed
FROM survey_responses
WINDOW copies AS (PARTITION BY locationid, orderid, surveyid, surveytransid, itemid)
QUALIFY row_number() OVER (copies ORDER BY syscosmosts DESC) = 1
