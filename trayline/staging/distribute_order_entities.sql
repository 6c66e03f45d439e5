-- Control totals of the staging tables by folder.
SELECT bronze_folderpath, entity, count(*) AS row_count, sum(amount)::decimal(22,3) AS amount
FROM staged_entities GROUP BY bronze_folderpath, entity
