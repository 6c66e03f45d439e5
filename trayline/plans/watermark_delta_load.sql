-- Three runs by mark. A run's greatest version is always selected, so a mark is a running maximum.
WITH seen AS (
    SELECT *, 1 + (right(bronze_folderpath, 13) >= '2026/03/02/00')::int
        + (right(bronze_folderpath, 13) >= '2026/03/09/00')::int AS run_number
    FROM deliveries
), runs AS (
    SELECT entity, run_number,
        (SELECT max(syscosmosts) FROM seen s WHERE s.entity = r.entity AND s.run_number < r.run_number) AS mark_before,
        (SELECT max(syscosmosts) FROM seen s WHERE s.entity = r.entity AND s.run_number <= r.run_number) AS mark_after
    FROM (SELECT entity, unnest([1, 2, 3]) AS run_number FROM unnest(['orders', 'events']) e(entity)) r
), per_key AS (
    SELECT entity, run_number, count(*) AS arrived,
        count(*) FILTER (mark_before IS NULL OR syscosmosts > mark_before - 600) AS chosen,
        min(if(chosen > 0, run_number, 99)) OVER (PARTITION BY entity, locationid, id) AS stored_in
    FROM seen JOIN runs USING (entity, run_number) GROUP BY entity, run_number, locationid, id
)
SELECT runs.*, coalesce(sum(arrived), 0)::bigint AS rows_seen, coalesce(sum(chosen), 0)::bigint AS rows_selected,
    count(*) FILTER (stored_in = run_number) AS keys_inserted, count(*) FILTER (stored_in > run_number) AS keys_missed
FROM runs LEFT JOIN per_key USING (entity, run_number) GROUP BY ALL
