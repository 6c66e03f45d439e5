-- Sales in five grains of time.
WITH hours AS (
    SELECT clock, h, printf('%02d', h) AS hour_bucket,
        CASE WHEN h < 6 THEN 'Overnight_0_5' WHEN h < 10 THEN 'Breakfast_6_9' WHEN h < 14 THEN 'Lunch_10_13'
            WHEN h < 16 THEN 'Afternoon_Snack_14_15' WHEN h < 22 THEN 'Dinner_16_21' ELSE 'Late_Night_22_23' END
                AS daypart
    FROM (SELECT h, unnest(['local', 'utc']) AS clock FROM range(24) t(h))
), clocked AS (
    SELECT locationid, ordertotal, unnest(['local', 'utc']) AS clock,
        unnest([hour(orderdatelocal), hour(orderdateutc)]) AS h
    FROM fact_orders
), bucketed AS (
    SELECT clock || '_hour' AS grain, hour_bucket AS bucket, locationid, ordertotal FROM clocked
    FULL JOIN hours USING (clock, h)
    UNION ALL SELECT clock || '_daypart', daypart, locationid, ordertotal FROM clocked LEFT JOIN hours USING (clock, h)
    UNION ALL SELECT 'business_day', businessdate::varchar, locationid, ordertotal FROM fact_orders
)
SELECT grain, coalesce(bucket, 'unknown') AS bucket, count(locationid) AS total_orders,
    count(DISTINCT locationid) AS locations, coalesce(sum(ordertotal), 0)::decimal(22,3) AS total_sales
FROM bucketed GROUP BY ALL
