-- Expected against arrived hour folders.
WITH arrived AS (
    SELECT entity, try_strptime(regexp_extract(bronze_folderpath, '\d{4}(/\d\d){3}$'), '%Y/%m/%d/%H') AS h,
        count(DISTINCT id) AS files, min(syscosmosts) AS min_version, max(syscosmosts) AS max_version
    FROM deliveries WHERE h IS NOT NULL GROUP BY entity, h
), expected AS (
    SELECT *, unnest(['orders', 'events']) AS entity
    FROM (SELECT max(h) AS last_hour, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM arrived)
)
SELECT e.entity, strftime(e.h, '%Y%m%d%H')::int AS dateid,
    if(e.h + INTERVAL 1 HOUR >= last_hour, 'open', if(a.files > 0, 'completed', 'not found')) AS hour_status,
    coalesce(a.files, 0) AS file_count, a.min_version, a.max_version, p.max_version AS previous_max_version,
    (round((a.min_version - p.max_version) * 100 / 60) / 100)::decimal(20,2) AS gap_minutes
FROM expected e
ASOF LEFT JOIN arrived p ON p.entity = e.entity AND p.h < e.h
LEFT JOIN arrived a ON a.entity = e.entity AND a.h = e.h
