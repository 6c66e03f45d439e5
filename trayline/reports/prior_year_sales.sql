-- The sales of each hour of 2026 beside those of its counterpart in 2025.
WITH sales AS (
    SELECT dateid, count(*) AS n, sum(ordertotal) AS total FROM fact_orders GROUP BY dateid
), slots AS (
    SELECT t, strftime(t, '%Y%m%d%H')::int AS dateid, ((t::date - DATE '2023-01-01') // 7 % 52 + 1)::int AS weekval,
        dayofweek(t)::int AS daynum, hour(t) AS h
    FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 HOUR) r(t)
), hours AS (
    SELECT slots.*, coalesce(n, 0) AS order_count, coalesce(total, 0)::decimal(22,3) AS sales_total
    FROM slots LEFT JOIN sales USING (dateid)
)
SELECT this.dateid, earlier.dateid AS prior_dateid, weekval, daynum,
    CASE WHEN h < 3 OR h > 16 THEN 'Dinner' WHEN h < 12 THEN 'Breakfast' ELSE 'Lunch' END AS daypart,
    this.order_count, this.sales_total, earlier.order_count AS prior_order_count,
    earlier.sales_total AS prior_sales_total
FROM hours this JOIN hours earlier USING (weekval, daynum, h)
WHERE year(this.t) = 2026 AND year(earlier.t) = 2025
